"""Write batches of document changes to stored indexes. See ``index_reader`` for the storage layout."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, desc, inline, lit, struct, when

from lexlake.operators.dictionary import (
    posting_block_id,
    build_dictionary,
    aggregate_posting_runs,
)
from lexlake.operators.documents import change_rejection_reason, is_add
from lexlake.operators.indexing import sum_field_lengths, build_versions_and_postings
from lexlake.plans.joins import anti_join, semi_join, prefilter, union_all
from lexlake.plans.key_ranges import build_key_range_filter
from lexlake.plans.ranking import latest, top_k
from lexlake.plans.scratch import materialize, run_concurrently, scratch_scope
from lexlake.plans.sizing import (
    repartition_by_range,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from lexlake.schema import DOCUMENT_KEY, TERM_KEY, TITLE_AND_BODY, IndexSchema
from lexlake.sources.folders import Folder
from lexlake.sources.identity import ChangedInputError, fingerprint, fingerprint_metric
from lexlake.sources.index_tables import write_clustered
from lexlake.sources.tables import empty_table
from lexlake.storage.commits import Commit, validate_label
from lexlake.storage.index_reader import (
    VERSION_KEY,
    IndexFolder,
    IndexReader,
    Snapshot,
    is_packed,
    new_segment_id,
)

_POSTING_SORT_COLUMNS = ["term", "field", "block", "doc_id"]


class IndexWriter:
    """The single writer for all indexes under a root directory, which is initialized if needed.

    Changes have ``index_id``, ``doc_id``, ``seq``, ``op`` and the schema's fields. The highest ``seq`` per document
    wins, regardless of batch boundaries. Writes are idempotent by batch label: each label is published at most once,
    replaying a batch is a no-op, and reusing a label to store different data is rejected.

    With ``keeps_dictionary``, each commit also does the work of ``refresh_dictionary``, so readers never see an
    index without a dictionary.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: IndexSchema = TITLE_AND_BODY,
        keeps_dictionary: bool = False,
    ):
        self._spark = spark
        self.schema = schema
        self._keeps_dictionary = keeps_dictionary
        self._folder = IndexFolder(spark, root)
        self._log = self._folder.log
        self._staged = Folder(spark, f"{root}/_staged")
        if self._log.latest() is None:
            self._log.publish(None, "_create", self._holding([]))
        elif (existing_schema := self.snapshot().schema) != schema:
            raise ValueError(
                f"the indexes under {root} were created with another schema: {existing_schema}"
            )

    def snapshot(self) -> Snapshot:
        return self._folder.snapshot()

    def labels(self) -> list[str]:
        """Return all commit labels in order. Internal labels start with an underscore."""
        return self._log.labels()

    def reader(self) -> IndexReader:
        """Return a reader that shares this writer's segment file listings."""
        return IndexReader(self._spark, self._folder)

    def build(
        self, changes: DataFrame, label: str, with_dictionary: bool = True
    ) -> Snapshot:
        """Stage and commit a bulk load with one path prefix per index. Only the first load can include a dictionary."""
        is_initial_load = not self.snapshot().segments
        return self.append(
            changes,
            label,
            packed=False,
            with_dictionary=with_dictionary and is_initial_load,
        )

    def append(self, changes: DataFrame, label: str, **options) -> Snapshot:
        """Stage and commit a batch without modifying existing files. ``options`` are passed to ``stage``."""
        self.stage(changes, label, **options)
        return self.commit(label)

    def rebuild(self, indexes: DataFrame, changes: DataFrame, label: str) -> Snapshot:
        """Rebuild ``indexes`` from their rows in ``changes`` in one commit, leaving other indexes unchanged."""
        return self.append(
            semi_join(changes, indexes, ["index_id"]),
            label,
            packed=False,
            replaces=indexes,
        )

    def drop(self, indexes: DataFrame, label: str) -> Snapshot:
        """Delete all data in ``indexes``. It remains visible to readers of earlier commits."""
        fields_ddl = "".join(
            f", {field.name} {field.data_type}" for field in self.schema.fields
        )
        empty_changes = empty_table(
            self._spark,
            f"index_id string, doc_id bigint, seq bigint, op string{fields_ddl}",
        )
        return self.rebuild(indexes, empty_changes, label)

    def stage(
        self,
        changes: DataFrame,
        label: str,
        packed: bool = True,
        keep_versions: bool = False,
        replaces: DataFrame | None = None,
        with_dictionary: bool = False,
    ) -> None:
        """Write a batch as an uncommitted segment. Once committed, it supersedes the indexes in ``replaces``.

        With ``keep_versions``, the segment retains changes superseded within the same batch. Otherwise,
        ``with_dictionary`` builds a dictionary, used only if this becomes the first segment. ``changes`` is scanned
        once: the fingerprint for replay detection is collected as an observed metric during the write.
        """
        validate_label(label)
        if label.startswith("_"):
            raise ValueError(
                f"labels that start with '_' are the writer's own: {label!r}"
            )
        batch = self._distinct_changes(changes, keep_versions)
        replaces_hash = (
            None if replaces is None else fingerprint(replaces.select("index_id"))
        )
        if self._staged.has(label):
            return _require_same_input(
                self._staged.read_json(label)["input"],
                [fingerprint(batch), replaces_hash],
                label,
            )
        segment = new_segment_id(packed)
        metrics = self._index_batch(segment, batch)
        if replaces is not None:
            replaces.select("index_id").write.parquet(
                self._folder.segment_table(segment, "replaces")
            )
        manifest = {
            "segment": segment,
            "dictionary": self._sum_up(segment, with_dictionary and not keep_versions),
            "keeps_versions": keep_versions,
            "replaces": replaces is not None,
            "rejects": metrics["n_rejected"] > 0,
            "input": [metrics["fingerprint"], replaces_hash],
        }
        self._staged.create_json(label, manifest)

    def stage_all(self, batches: Mapping[str, DataFrame], **options) -> None:
        """Stage batches keyed by label. They run concurrently because staging does not depend on commits."""
        run_concurrently(
            self._spark,
            *(
                partial(self.stage, batch, label, **options)
                for label, batch in batches.items()
            ),
        )

    def commit(self, label: str, superseded: DataFrame | None = None) -> Snapshot:
        """Publish a staged batch if it is not already published, and return its commit's snapshot.

        If the ``superseded`` versions are known, pass them with the schema of ``Snapshot.retired`` to skip the lookup.
        """
        if existing_commit := self._log.find(label):
            return Snapshot(self._folder, existing_commit)
        if not self._staged.has(label):
            raise LookupError(f"no batch has been staged as {label!r}")
        parent = self._log.latest()
        manifest = self._staged.read_json(label)
        content = parent.content | {
            "segments": [*parent.content["segments"], manifest["segment"]],
            "rejected": parent.content["rejected"]
            + ([manifest["segment"]] if manifest["rejects"] else []),
            "dictionary": (parent.content if parent.content["segments"] else manifest)[
                "dictionary"
            ],
        }
        if parent.content["segments"] or manifest["keeps_versions"]:
            if superseded is None:
                superseded = self._overtaken(replace(parent, content=content), manifest)
            content["retired"] = [*content["retired"], self._write_retired(superseded)]
        if self._keeps_dictionary:
            content["dictionary"] = self._write_dictionary(
                Snapshot(self._folder, replace(parent, content=content))
            )
        return Snapshot(self._folder, self._log.publish(parent, label, content))

    def commit_all(
        self, labels: Iterable[str], on_commit: Callable[[Snapshot], object]
    ) -> list[Snapshot]:
        """Commit staged batches in order, calling ``on_commit`` on each snapshot concurrently with the next commit."""
        snapshots = []
        for label in labels:
            pending_callbacks = (
                partial(on_commit, snapshot) for snapshot in snapshots[-1:]
            )
            snapshots.append(
                run_concurrently(
                    self._spark, partial(self.commit, label), *pending_callbacks
                )[0]
            )
        if snapshots:
            on_commit(snapshots[-1])
        return snapshots

    def load(self, versions: DataFrame, postings: DataFrame, label: str) -> Snapshot:
        """Overwrite all indexes with rows from other stored indexes, without re-tokenizing."""
        if existing_commit := self._log.find(label):
            _require_same_input(
                existing_commit.content["input"], fingerprint(versions), label
            )
            return Snapshot(self._folder, existing_commit)
        parent = self._log.latest()
        content = self._copied(versions, postings) | {"input": fingerprint(versions)}
        return Snapshot(self._folder, self._log.publish(parent, label, content))

    def pending(self) -> list[str]:
        """Return the labels of batches that are fully staged but not committed."""
        return sorted(set(self._staged.names()) - set(self.labels()))

    def recover(self) -> Snapshot:
        """Commit each pending batch once after a restart. Partially written batches remain invisible."""
        for label in self.pending():
            self.commit(label)
        return self.snapshot()

    def compact(self) -> Snapshot:
        """Merge all segments into one, dropping retired versions and building a dictionary, without re-tokenizing.

        Deletes are retained as tombstones so that a late-arriving older version cannot restore a document. Old
        files are also retained for readers of earlier commits.
        """
        snapshot = self.snapshot()
        if len(snapshot.segments) <= 1 and not snapshot.commit.content["retired"]:
            return snapshot
        content = self._copied(snapshot.versions, snapshot.current_postings)
        return Snapshot(
            self._folder,
            self._log.publish(snapshot.commit, f"_compact-{uuid.uuid4().hex}", content),
        )

    def refresh_dictionary(self) -> Snapshot:
        """Update the dictionary incrementally from the postings added or retired since the last refresh.

        A plain append does not look up the terms of the versions it retires, so it leaves the affected indexes
        without a valid dictionary. Searches on those indexes then aggregate their posting lists at query time.
        """
        snapshot = self.snapshot()
        if snapshot.dictionary is not None:
            return snapshot
        content = snapshot.commit.content | {
            "dictionary": self._write_dictionary(snapshot)
        }
        return Snapshot(
            self._folder,
            self._log.publish(snapshot.commit, f"_count-{uuid.uuid4().hex}", content),
        )

    def _holding(self, segments: list[str], dictionary: dict | None = None) -> dict:
        """Build the content of a commit with the given segments and no retired versions."""
        tables = {
            "segments": segments,
            "retired": [],
            "rejected": [],
            "dictionary": dictionary,
        }
        return {
            "schema": asdict(self.schema)
            | {"fields": list(map(asdict, self.schema.fields))},
            **tables,
        }

    def _distinct_changes(self, changes: DataFrame, keep_versions: bool) -> DataFrame:
        """Deduplicate to the latest change per document, or to one per ``seq`` if invalid or ``keep_versions``."""
        typed_changes = changes.select(
            col("seq").cast("long"),
            "index_id",
            col("doc_id").cast("long"),
            "op",
            *(col(field.name).cast(field.data_type) for field in self.schema.fields),
        )
        dedup_seq = (
            col("seq")
            if keep_versions
            else when(change_rejection_reason().isNotNull(), col("seq"))
        )
        return latest(
            typed_changes.withColumn("_apart", dedup_seq), [*DOCUMENT_KEY, "_apart"]
        ).drop("_apart")

    def _index_batch(self, segment: str, batch: DataFrame) -> dict:
        """Index a batch and return its metrics. All tables inherit its partitioning, so postings are not shuffled."""
        n_partitions = estimate_num_partitions(batch)
        is_large = n_partitions is not None
        if not is_packed(segment):
            n_partitions = max(n_partitions or 0, get_shuffle_partitions(self._spark))
        if n_partitions:
            # Postings already clustered by index sort with fewer comparisons and better memory locality.
            batch = batch.repartitionByRange(
                n_partitions, *DOCUMENT_KEY, "seq"
            ).sortWithinPartitions(*DOCUMENT_KEY)
        observation = Observation()
        is_accepted = change_rejection_reason().isNull()
        metrics = fingerprint_metric(batch).alias("fingerprint"), count(
            change_rejection_reason()
        ).alias("n_rejected")
        versions = batch.observe(observation, *metrics).withColumns(
            {
                "live": is_add() & is_accepted,
                "rejected": when(
                    ~is_accepted,
                    struct(*batch.columns, change_rejection_reason().alias("reason")),
                ),
                "index_id": when(is_accepted, col("index_id")),
            }
        )
        self._write_segment(
            segment,
            build_versions_and_postings(versions, self.schema, in_bulk=is_large),
        )
        return observation.get

    def _copied(self, versions: DataFrame, postings: DataFrame) -> dict:
        """Copy stored rows into a new segment and return commit content that references only that segment."""
        segment = new_segment_id(packed=False)
        tables = {
            "versions": versions.drop("segment").repartitionByRange(*DOCUMENT_KEY),
            "postings": repartition_by_range(
                postings.drop("segment"), "index_id", *_POSTING_SORT_COLUMNS
            ),
        }
        self._write_segment(
            segment,
            union_all(df.withColumn("table", lit(name)) for name, df in tables.items()),
        )
        return self._holding([segment], self._sum_up(segment, with_dictionary=True))

    def _write_segment(self, segment: str, df: DataFrame) -> None:
        """Write versions, postings and rejected changes in one pass. Unpacked segments require clustered input."""
        data_path = f"{self._folder.segment(segment)}/data"
        df = df.withColumn("block", posting_block_id())
        if is_packed(segment):
            df.sortWithinPartitions(
                "table", "index_id", *_POSTING_SORT_COLUMNS
            ).write.partitionBy("table").parquet(data_path)
        else:
            write_clustered(df, data_path, _POSTING_SORT_COLUMNS, split_by=["table"])
        for name in ("versions", "postings"):
            # Without a marker, an empty table would have no directory and look like missing data.
            Folder(self._spark, self._folder.segment_table(segment, name)).create(
                "_SUCCESS", b""
            )

    def _sum_up(self, segment: str, with_dictionary: bool) -> dict | None:
        """Write a segment's statistics and, optionally, its dictionary."""
        segment_snapshot = Snapshot(
            self._folder, Commit(0, segment, self._holding([segment]))
        )
        _, dictionary = run_concurrently(
            self._spark,
            lambda: self._write_statistics(segment, segment_snapshot.written_versions),
            lambda: (
                self._write_dictionary(segment_snapshot) if with_dictionary else None
            ),
        )
        return dictionary

    def _write_statistics(self, segment: str, versions: DataFrame) -> None:
        statistics = sum_field_lengths(versions.select("index_id", inline("lengths")))
        path = self._folder.segment_table(segment, "statistics")
        if is_packed(segment):
            statistics.sortWithinPartitions("index_id").write.parquet(path)
        else:
            # Few rows, but one file per index: size-based partitioning would leave a single task writing every file.
            write_clustered(
                statistics.repartition(get_shuffle_partitions(self._spark), "index_id"),
                path,
                ["field"],
            )

    def _write_dictionary(self, snapshot: Snapshot) -> dict:
        """Write a snapshot's missing counts as a new dictionary table. Return all table names and their coverage."""
        coverage = snapshot.commit.content["dictionary"] or {
            "tables": [],
            "segments": [],
            "retired": [],
        }
        if coverage["tables"] and coverage["segments"] == snapshot.segments:
            return coverage
        name = uuid.uuid4().hex
        added = snapshot.beyond(coverage).current_postings
        retired = snapshot.postings_gone(coverage)
        in_runs = estimate_num_partitions(added) is not None
        deltas = [] if in_runs else [added.withColumn("sign", lit(1))]
        with scratch_scope():
            if retired is not None:
                # Range partitioning samples its input, so materialize to avoid scanning large segments twice.
                deltas.append(
                    (
                        materialize(retired)
                        if estimate_num_partitions(retired)
                        else retired
                    ).withColumn("sign", lit(-1))
                )
            entries = ([aggregate_posting_runs(added)] if in_runs else []) + (
                [_build_sorted_dictionary(union_all(deltas))] if deltas else []
            )
            union_all(entries).write.parquet(self._folder.dictionary_table(name))
        return {
            "tables": [*coverage["tables"], name],
            "in_runs": in_runs,
            **snapshot.extent,
        }

    def _write_retired(self, versions: DataFrame) -> str:
        name = uuid.uuid4().hex
        retired = versions.withColumn("retired_in", lit(name))
        retired.sortWithinPartitions(*DOCUMENT_KEY).write.parquet(
            self._folder.retired_table(name)
        )
        return name

    def _overtaken(self, pending_commit: Commit, manifest: dict) -> DataFrame:
        """Return the versions to retire when a segment is added: all but the highest ``seq`` of each of its documents.

        Deletes win ties on ``seq``. The scan of existing versions is pruned to the new segment's key ranges.
        """
        snapshot = Snapshot(self._folder, pending_commit)
        is_new = col("segment") == manifest["segment"]
        new = snapshot.written_versions.filter(is_new)
        existing = snapshot.versions.filter(~is_new)
        replaced = new.limit(0)
        if manifest["replaces"]:
            indexes = self._spark.read.parquet(
                self._folder.segment_table(manifest["segment"], "replaces")
            )
            replaced = semi_join(existing, indexes, ["index_id"])
            existing = anti_join(existing, indexes, ["index_id"])
        candidates = new.unionByName(
            prefilter(
                existing.filter(build_key_range_filter(new, *DOCUMENT_KEY)),
                new,
                DOCUMENT_KEY,
            )
        )
        latest_versions = top_k(
            candidates, DOCUMENT_KEY, [desc("seq"), "live", is_new], 1
        )
        return (
            anti_join(candidates, latest_versions, VERSION_KEY)
            .unionByName(replaced)
            .drop(*self.schema.stored)
        )


def _build_sorted_dictionary(postings: DataFrame) -> DataFrame:
    """Build a sorted dictionary from unordered signed postings."""
    if estimate_num_partitions(postings):
        # Most blocks have only one or two postings, so map-side aggregation would fill memory for little gain.
        entries = build_dictionary(
            repartition_by_range(postings, *TERM_KEY, "field", "block")
        )
    else:
        entries = build_dictionary(postings).repartitionByRange(*TERM_KEY)
    return entries.sortWithinPartitions(*TERM_KEY)


def _require_same_input(recorded: object, current: object, label: str) -> None:
    if current != recorded:
        raise ChangedInputError(
            f"another batch has the label {label!r}; use a new label or folder"
        )
