"""Streaming jobs that consume a document change feed."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    col,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    make_valid_utf8,
    min_by,
    size,
    struct,
    when,
)

from lexlake.functions.text import term_set, words
from lexlake.operators.documents import (
    get_accepted_changes,
    is_add,
    get_rejected_changes,
)
from lexlake.operators.indexing import build_postings, extract_distinct_terms
from lexlake.plans.joins import fetch, lookup, union_all
from lexlake.plans.scratch import materialize
from lexlake.plans.sizing import build_pruning_filter, with_join_hint
from lexlake.schema import (
    DOCUMENT_KEY,
    POSTING_LIST_KEY,
    QUERY_KEY,
    TERM_KEY,
    TITLE_AND_BODY,
    IndexSchema,
)
from lexlake.sources.folders import Folder
from lexlake.sources.identity import require_same_input
from lexlake.storage.commits import validate_label
from lexlake.storage.index_writer import IndexWriter
from lexlake.streaming.base import StreamJob, TableJob
from lexlake.streaming.versions import (
    IDS_PER_STATE_ROW,
    IDS_PER_WIDE_STATE_ROW,
    VERSION_SCHEMA,
    compute_version_changes,
)
from lexlake.upkeep.publishing import IndexCatalog


class IndexIngest(StreamJob):
    """Indexes each micro-batch and publishes it as one commit under the job's directory and in its ``catalog``.

    The state tracks each document's version, segment and field lengths, so commits do not read earlier segments.
    This requires the stream to be the only writer, and it fails if it detects a commit from another writer.

    To resume after a bulk build or a delete by query, pass a new stream name as ``takeover``. The stream then gets
    its own checkpoint, and its state is bootstrapped from the versions in the indexes when the name is first used.
    The source may overlap with those versions: changes that are already applied or superseded are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: IndexSchema = TITLE_AND_BODY,
        takeover: str | None = None,
    ):
        super().__init__(spark, folder)
        self.writer = IndexWriter(spark, folder, schema)
        self._catalog = IndexCatalog(spark, f"{folder}/catalog")
        self._label_prefix = "batch-"
        self._start_commit = 0
        self._inherited = None
        if takeover is not None:
            validate_label(takeover)
            takeover_dir = Folder(spark, f"{folder}/_takeovers/{takeover}")
            if not takeover_dir.has("start.json"):
                takeover_dir.create_json(
                    "start.json", self._write_inherited(takeover_dir)
                )
            bootstrap = takeover_dir.read_json("start.json")
            self._label_prefix = f"{takeover}-batch-"
            self._start_commit = bootstrap["commit"]
            self._inherited = f"{takeover_dir.path}/{bootstrap['versions']}"
            self._progress = f"{takeover_dir.path}/progress"
        self._require_sole_writer()

    def changes(self, feed: DataFrame) -> DataFrame:
        """Union ``compute_version_changes`` with each raw ``change``, keeping document text out of the state store."""
        lengths = array(
            *(
                size(words(name)).cast("string")
                for name in self.writer.schema.searchable
            )
        )
        initial_versions = (
            feed.sparkSession.readStream.schema(VERSION_SCHEMA).parquet(self._inherited)
            if self._inherited
            else None
        )
        version_changes = compute_version_changes(
            feed, lengths, initial_versions, self._ids_per_state_row()
        )
        return union_all([version_changes, feed.select(struct("*").alias("change"))])

    def write(self, changes: DataFrame, batch_id: int) -> None:
        raw_changes = changes.filter("sign IS NULL").select("change.*")
        label = f"{self._label_prefix}{batch_id}"
        latest_changes = fetch(
            raw_changes, changes.filter("sign = 1"), [*DOCUMENT_KEY, "seq"], "left_semi"
        )
        self.writer.stage(
            latest_changes.unionByName(
                get_rejected_changes(raw_changes).drop("reason")
            ),
            label,
        )
        self._require_sole_writer()
        snapshot = self.writer.commit(
            label, self._located(changes.filter("sign = -1"), batch_id)
        )
        self._catalog.publish_addition(snapshot, raw_changes)

    def compact(self) -> None:
        snapshot = self.writer.compact()
        self._catalog.publish(snapshot, snapshot.written_versions)

    def _ids_per_state_row(self) -> int:
        """Return the state row width recorded in the checkpoint. Existing state with no record uses narrow rows."""
        checkpoint_dir = Folder(self.spark, self._progress)
        if not checkpoint_dir.has("state_layout.json"):
            ids_per_row = (
                IDS_PER_STATE_ROW
                if checkpoint_dir.has("offsets")
                else IDS_PER_WIDE_STATE_ROW
            )
            checkpoint_dir.create_json(
                "state_layout.json", {"ids_per_row": ids_per_row}
            )
        return checkpoint_dir.read_json("state_layout.json")["ids_per_row"]

    def _write_inherited(self, takeover_dir: Folder) -> dict:
        """Write the current versions to bootstrap the state, without reading postings or stored fields."""
        snapshot = self.writer.snapshot()
        name = uuid.uuid4().hex
        segment_position = (
            array_position(lit(snapshot.segments).cast("array<string>"), col("segment"))
            - 1
        )
        snapshot.versions.select(
            *DOCUMENT_KEY,
            "seq",
            when(col("live"), col("lengths.dl").cast("array<string>")).alias("memo"),
            (segment_position - len(snapshot.segments)).alias("batch"),
        ).write.parquet(f"{takeover_dir.path}/{name}")
        return {"commit": snapshot.commit.number, "versions": name}

    def _require_sole_writer(self) -> None:
        """Raise if another writer has committed. Runs every batch, so only the last data-changing commit is checked."""
        snapshot = self.writer.snapshot()
        while (
            snapshot.commit.number > self._start_commit
            and snapshot.commit.label.startswith("_")
        ):
            snapshot = snapshot.previous()
        commit = snapshot.commit
        if commit.number > self._start_commit and not re.fullmatch(
            rf"{self._label_prefix}\d+", commit.label
        ):
            raise ValueError(
                f"another writer has committed {commit.label!r} under {self.folder}; start a new takeover"
            )

    def _located(self, superseded: DataFrame, batch_id: int) -> DataFrame:
        """Resolve each version's ``segment``. Each batch adds one segment, and the first holds all compacted batches.

        Segments that predate a takeover are treated as batches with negative IDs.
        """
        segments = self.writer.snapshot().segments
        segment_position = greatest(
            col("batch") - batch_id + len(segments), lit(0)
        ).cast("int")
        fields = lit(self.writer.schema.searchable)
        lengths = col("memo").cast("array<bigint>")
        return superseded.select(
            *DOCUMENT_KEY,
            "seq",
            isnotnull("memo").alias("live"),
            arrays_zip(fields.alias("field"), lengths.alias("dl")).alias("lengths"),
            get(lit(segments).cast("array<string>"), segment_position).alias("segment"),
        )


class AlertsJob(TableJob):
    """Maintains the ``alerts`` table: one row per saved search and document with a matching version."""

    TABLES = {
        "alerts": "query_id bigint, doc_id bigint, first_seq bigint, title string, n_versions bigint"
    }
    OUTPUT_MODE = "update"

    def __init__(self, spark: SparkSession, folder: str, searches: DataFrame):
        super().__init__(
            spark, folder, alerts=["latest", ["query_id", "doc_id"], "n_versions"]
        )
        require_same_input(folder, "set of searches", searches)
        terms = materialize(
            searches.select(
                *QUERY_KEY, explode(term_set("query_text")).alias("term")
            ).distinct()
        )
        self._terms = with_join_hint(terms)
        self._is_watched = build_pruning_filter(terms, "index_id")

    def changes(self, feed: DataFrame) -> DataFrame:
        versions = get_accepted_changes(feed).filter(is_add() & self._is_watched)
        return (
            lookup(
                extract_distinct_terms(versions, TITLE_AND_BODY, keep=["seq", "title"]),
                self._terms,
                TERM_KEY,
                "inner",
            )
            .dropDuplicates(["seq", "query_id"])
            .groupBy("query_id", "doc_id")
            .agg(
                F.min("seq").alias("first_seq"),
                min_by("title", "seq").alias("title"),
                count("*").alias("n_versions"),
            )
        )


class TermStatisticsJob(TableJob):
    """Maintains ``term_stats`` incrementally: each batch adds counts for new versions and retracts superseded ones.

    The state stores each document's current text fields, which are re-tokenized when the version is superseded.
    """

    TABLES = {
        "term_stats": "index_id string, field string, term string, df bigint, cf bigint"
    }

    def __init__(
        self, spark: SparkSession, folder: str, schema: IndexSchema = TITLE_AND_BODY
    ):
        super().__init__(
            spark, folder, term_stats=["totals", POSTING_LIST_KEY, ["df", "cf"]]
        )
        self._schema = schema

    def changes(self, feed: DataFrame) -> DataFrame:
        return compute_version_changes(
            feed, array(*map(make_valid_utf8, self._schema.searchable))
        )

    def rows_for_tables(
        self, changes: DataFrame, batch_id: int
    ) -> dict[str, DataFrame]:
        text_columns = (
            get("memo", i).alias(name) for i, name in enumerate(self._schema.searchable)
        )
        versions = changes.select(
            *DOCUMENT_KEY, *text_columns, col("sign").alias("_sign")
        )
        agg_exprs = F.sum("_sign").alias("df"), F.sum(col("_sign") * col("tf")).alias(
            "cf"
        )
        deltas = (
            build_postings(versions, self._schema, keep=["_sign"])
            .groupBy(*POSTING_LIST_KEY)
            .agg(*agg_exprs)
        )
        return {"term_stats": deltas.filter("df != 0 OR cf != 0")}
