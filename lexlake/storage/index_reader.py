"""Read stored indexes as of a commit.

Each batch is stored as a segment, ``<root>/segments/<id>/``, with three tables:

* ``versions``: each change's key, ``seq``, field lengths and stored fields; ``live`` is false for a tombstone
* ``postings``: the inverted index of the live versions, sorted by term, field and block
* ``statistics``: document and token totals per field

Bulk builds and compactions write each index under its own prefix of these tables. Incremental batches are
*packed*: their indexes share files sorted by index, which avoids creating files for every tenant on every commit.

A commit lists the visible segments and the tables under ``<root>/retired/``, which identify retired (superseded)
versions. A segment's ``rejected`` table holds the changes that could not be indexed. A commit may also reference
tables under ``<root>/dictionaries/``, which together aggregate the postings for a set of segments and retired tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, inline, lit

from lexlake.operators.dictionary import DICTIONARY_SCHEMA, merge_blocks
from lexlake.operators.documents import stored_fields
from lexlake.operators.indexing import (
    POSTINGS_SCHEMA,
    VERSIONS_SCHEMA,
    build_versions_schema,
)
from lexlake.plans.joins import anti_join_wide, fetch, union_all
from lexlake.plans.scratch import run_concurrently
from lexlake.plans.sizing import (
    collect_distinct_if_small,
    fits_broadcast,
    isin_expr,
    estimate_num_partitions,
)
from lexlake.schema import DOCUMENT_KEY, Field, IndexSchema
from lexlake.search.index import TableIndex
from lexlake.sources.index_tables import (
    MAX_PROBED_PREFIXES,
    read_index_table,
    get_pruning_ids,
)
from lexlake.sources.tables import empty_table
from lexlake.storage.commits import Commit, CommitLog

VERSION_KEY = [*DOCUMENT_KEY, "seq", "segment"]
# Broadcast retired keys up to this size, regardless of the session's broadcast threshold, to avoid shuffling postings.
MAX_RETIRED_BYTES = 16 << 20

_PACKED_SUFFIX = "-packed"


def new_segment_id(packed: bool) -> str:
    return uuid.uuid4().hex + (_PACKED_SUFFIX if packed else "")


def is_packed(segment: str) -> bool:
    return segment.endswith(_PACKED_SUFFIX)


class IndexFolder:
    """The root folder of a set of indexes. Segments are immutable, so each table's files are listed only once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.log = CommitLog(spark, root)
        self._scans: dict[str, DataFrame] = {}

    def segment(self, segment: str) -> str:
        return f"{self.root}/segments/{segment}"

    def segment_table(self, segment: str, name: str) -> str:
        return f"{self.segment(segment)}/{'data/table=' if name != 'statistics' else ''}{name}"

    def retired_table(self, name: str) -> str:
        return f"{self.root}/retired/{name}"

    def dictionary_table(self, name: str) -> str:
        return f"{self.root}/dictionaries/{name}"

    def scan(
        self, segment: str, name: str, schema: str, index_ids: list[str] | None
    ) -> DataFrame:
        """Read a segment table. The result contains all rows for ``index_ids`` and may include other indexes."""
        folder = self.segment_table(segment, name)
        if folder in self._scans:
            df = self._scans[folder]
        elif is_packed(segment):
            df = self._scans[folder] = self.spark.read.schema(schema).parquet(folder)
        elif index_ids is None or len(index_ids) > MAX_PROBED_PREFIXES:
            df = self._scans[folder] = read_index_table(self.spark, folder, schema)
        else:
            df = read_index_table(self.spark, folder, schema, index_ids)
        return df.withColumn("segment", lit(segment))

    def snapshot(self, as_of: int | None = None) -> Snapshot:
        commit = self.log.latest() if as_of is None else self.log.get(as_of)
        if commit is None:
            raise FileNotFoundError(f"no index has been created under {self.root}")
        return Snapshot(self, commit)


class IndexReader:
    """A reader pinned to one commit (the latest by default) until ``reload`` is called."""

    def __init__(
        self, spark: SparkSession, root: str | IndexFolder, as_of: int | None = None
    ):
        self._folder = IndexFolder(spark, root) if isinstance(root, str) else root
        self.snapshot = self._folder.snapshot(as_of)

    def reload(self) -> Snapshot:
        self.snapshot = self._folder.snapshot()
        return self.snapshot


def open_snapshot(spark: SparkSession, root: str, as_of: int | None = None) -> Snapshot:
    """Open the indexes under ``root`` as of a commit number (the latest by default). Commit 0 is empty."""
    return IndexFolder(spark, root).snapshot(as_of)


class Snapshot(TableIndex):
    """An immutable view of the stored indexes at one commit. Later commits do not affect its hits or scores."""

    def __init__(
        self,
        folder: IndexFolder,
        commit: Commit,
        index_ids: list[str] | None = None,
        pruning: DataFrame | None = None,
    ):
        self._folder = folder
        self._spark = folder.spark
        self.commit = commit
        self._index_ids = index_ids
        self._pruning = pruning
        self.segments: list[str] = commit.content["segments"]
        schema_spec = commit.content["schema"]
        self.schema = IndexSchema(
            tuple(Field(**field) for field in schema_spec["fields"]),
            schema_spec["positions"],
        )

    def only(self, index_ids: list[str]) -> Snapshot:
        selected_ids = [
            index_id
            for index_id in index_ids
            if self._index_ids is None or index_id in self._index_ids
        ]
        return (
            self
            if selected_ids == self._index_ids
            else self._narrowed(selected_ids, self._pruning)
        )

    def among(self, indexes: DataFrame) -> Snapshot:
        return (
            self
            if all(map(is_packed, self.segments))
            else self._narrowed(self._index_ids, get_pruning_ids(indexes))
        )

    def previous(self) -> Snapshot:
        return self._folder.snapshot(self.commit.number - 1)

    def addition(self) -> Snapshot:
        """Return a snapshot of only the segments and retired versions added since the previous commit."""
        return self.beyond(self.previous().extent)

    @property
    def extent(self) -> dict[str, list[str]]:
        """The names of the ``segments`` and ``retired`` tables. Derived tables record these to track their coverage."""
        return {name: self.commit.content[name] for name in ("segments", "retired")}

    def extends(self, earlier: dict) -> bool:
        """Return whether all commits since an earlier ``extent`` were appends, with no compaction."""
        return all(
            set(earlier[name]) <= set(tables) for name, tables in self.extent.items()
        )

    def beyond(self, earlier: dict) -> Snapshot:
        """Return a snapshot of only the segments and retired versions added since an earlier ``extent``."""
        return self._part(
            **{
                name: sorted(set(tables) - set(earlier[name]))
                for name, tables in self.extent.items()
            }
        )

    def retired_from(self, earlier: dict) -> DataFrame:
        """Return the versions that were live in an earlier ``extent`` and have since been retired."""
        return self.beyond(earlier).retired.filter(
            col("live") & isin_expr("segment", earlier["segments"])
        )

    def postings_gone(self, earlier: dict) -> DataFrame | None:
        """Return the postings of an earlier ``extent`` that have since been retired, or None if no documents were.

        Only the earlier segments and indexes with retired documents are scanned, and nearly all unaffected postings
        are filtered out before the shuffle.
        """
        if not (earlier["segments"] and self.beyond(earlier).extent["retired"]):
            return None
        retired_keys = self.retired_from(earlier).select(*VERSION_KEY)
        if (segments := collect_distinct_if_small(retired_keys, "segment")) == []:
            return None
        postings = (
            self._part(segments=segments or earlier["segments"], retired=[])
            .covering(retired_keys)
            .written_postings
        )
        return fetch(postings, retired_keys, VERSION_KEY, "left_semi")

    @cached_property
    def written_versions(self) -> DataFrame:
        """All versions in the visible segments, including retired versions."""
        return self._table("versions", build_versions_schema(self.schema))

    @cached_property
    def written_statistics(self) -> DataFrame:
        schema = "index_id string, field string, n_docs bigint, total_tokens bigint"
        return self._visible(self._table("statistics", schema))

    @cached_property
    def written_postings(self) -> DataFrame:
        """All postings in the visible segments, including those of retired versions."""
        positions = ["positions array<int>"] if self.schema.positions else []
        return self._table(
            "postings",
            ", ".join([POSTINGS_SCHEMA, *positions, "seq bigint, block tinyint"]),
        )

    @cached_property
    def retired(self) -> DataFrame:
        """The keys and field lengths of superseded versions, with the name of the table that retired each one."""
        schema = f"{VERSIONS_SCHEMA}, segment string, retired_in string"
        folders = [
            self._folder.retired_table(name) for name in self.commit.content["retired"]
        ]
        if not folders:
            return empty_table(self._spark, schema)
        return self._visible(
            self._own(self._spark.read.schema(schema).parquet(*folders))
        )

    @cached_property
    def versions(self) -> DataFrame:
        """The latest version of each document, including tombstones."""
        return self.without_retired(self.written_versions)

    @cached_property
    def documents(self) -> DataFrame:
        return stored_fields(self.versions.filter("live"), self.schema)

    @cached_property
    def current_postings(self) -> DataFrame:
        """``written_postings`` excluding retired versions. For large segments, few retained postings are shuffled."""
        if not (
            self.commit.content["retired"]
            and estimate_num_partitions(self.written_postings)
        ):
            return self.without_retired(self.written_postings)
        # Only live versions have postings, and most versions retired by an ``addition`` are outside its own segments.
        retired_keys = self.retired.filter(
            col("live") & isin_expr("segment", self.segments)
        ).select(*VERSION_KEY)
        postings = self._visible(self.written_postings)
        if fits_broadcast(retired_keys, MAX_RETIRED_BYTES):
            return postings.join(
                broadcast(retired_keys), VERSION_KEY, "left_anti"
            ).select(postings.columns)
        return anti_join_wide(postings, retired_keys, VERSION_KEY)

    @cached_property
    def postings(self) -> DataFrame:
        return self.current_postings.drop("seq", "segment", "block")

    @cached_property
    def dictionary(self) -> DataFrame | None:
        """The term dictionary, or None if missing or stale for any selected index. Other indexes may have changed."""
        if (metadata := self.commit.content["dictionary"]) is None:
            return None
        delta = self.beyond(metadata)
        if delta.segments and not (
            delta.written_versions.isEmpty() and delta.retired.isEmpty()
        ):
            return None
        folders = map(self._folder.dictionary_table, metadata["tables"])
        return self._own(self._spark.read.schema(DICTIONARY_SCHEMA).parquet(*folders))

    def dictionary_of(self, terms: DataFrame) -> DataFrame:
        entries = super().dictionary_of(terms)
        metadata = self.commit.content["dictionary"]
        return (
            merge_blocks(entries)
            if len(metadata["tables"]) > 1 or metadata.get("in_runs")
            else entries
        )

    @cached_property
    def statistics(self) -> DataFrame:
        if len(self.segments) == 1 and not self.commit.content["retired"]:
            return self.written_statistics.drop("segment")
        lengths = self.retired.select("index_id", inline("lengths"))
        retractions = lengths.selectExpr(
            "index_id", "field", "-1 AS n_docs", "-dl AS total_tokens"
        )
        return (
            union_all([self.written_statistics, retractions])
            .groupBy("index_id", "field")
            .agg(
                F.sum("n_docs").alias("n_docs"),
                F.sum("total_tokens").alias("total_tokens"),
            )
            .filter(col("n_docs") > 0)
        )

    @cached_property
    def rejected(self) -> DataFrame:
        """The changes quarantined since the last compaction, each with a ``reason``."""
        folders = [
            self._folder.segment_table(name, "rejected")
            for name in self.commit.content["rejected"]
        ]
        if not folders:
            return empty_table(
                self._spark, "seq bigint, index_id string, doc_id bigint, reason string"
            )
        df = self._spark.read.option("recursiveFileLookup", "true").parquet(*folders)
        return self._own(df.select("rejected.*")).dropDuplicates(["seq"])

    def without_retired(self, df: DataFrame) -> DataFrame:
        """Filter out rows of ``written_versions`` or ``written_postings`` that belong to superseded versions."""
        df = self._visible(df)
        if not self.commit.content["retired"]:
            return df
        return df.join(
            self.retired.select(*VERSION_KEY), VERSION_KEY, "left_anti"
        ).select(df.columns)

    def select_postings(self, selector: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``selector`` before the anti-join with retired versions, so only the selected postings are shuffled."""
        return self.without_retired(selector(self.written_postings)).drop(
            "seq", "segment"
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        if not self.segments:
            return empty_table(self._spark, f"{schema}, segment string")
        scans = (
            partial(self._folder.scan, segment, name, schema, self._index_ids)
            for segment in self.segments
        )
        return self._own(union_all(run_concurrently(self._spark, *scans)))

    def _part(self, **extent: list[str]) -> Snapshot:
        content = self.commit.content | extent | {"rejected": [], "dictionary": None}
        return Snapshot(
            self._folder,
            replace(self.commit, content=content),
            self._index_ids,
            self._pruning,
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, since all of a commit's segments and retired tables are visible to every index."""
        return df

    def _narrowed(
        self, index_ids: list[str] | None, pruning: DataFrame | None
    ) -> Snapshot:
        return Snapshot(self._folder, self.commit, index_ids, pruning)

    def _own(self, df: DataFrame) -> DataFrame:
        if self._pruning is not None:
            df = df.join(self._pruning, "index_id", "left_semi").select(df.columns)
        return (
            df
            if self._index_ids is None
            else df.filter(isin_expr("index_id", self._index_ids))
        )
