"""Bulk reads and updates of a catalog shared by many indexes.

``directories`` registers the indexes, ``files`` lists their data files, and ``metadata`` holds small files that
are always overwritten in full. Ids and paths are compared exactly, and empty content is distinct from null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from lexlake.plans.joins import anti_join, flag_matches, semi_join, lookup, union_all
from lexlake.plans.ranking import latest
from lexlake.plans.running import RunningAggregate, with_running_aggregates
from lexlake.plans.scratch import materialize
from lexlake.schema import FILE_KEY
from lexlake.sources.tables import SCHEMAS

CALL_OPS = ("open", "write", "purge", "drop")
PRIMARY_KEYS = {"directories": ["index_id"], "files": FILE_KEY, "metadata": FILE_KEY}
CATALOG_SCHEMAS = {name: SCHEMAS[f"index_{name}"] for name in PRIMARY_KEYS}
# One row per processed call. ``entry`` is a hash of the path it wrote, and ``resets`` is true if it
# registered, purged or dropped its index.
SEEN_CALLS_SCHEMA = "seq bigint, index_id string, entry bigint, resets boolean"


@dataclass(frozen=True)
class Catalog:
    directories: DataFrame
    files: DataFrame
    metadata: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "directories": self.directories,
            "files": self.files,
            "metadata": self.metadata,
        }

    def rows(self) -> DataFrame:
        """Union all tables as ``table_name, index_id, path, deleted, content``. Directory rows have an empty path."""
        tagged = (
            table.select(lit(name).alias("table_name"), "*")
            for name, table in self.tables().items()
        )
        return union_all(tagged).fillna({"path": ""})

    def without_repeats(self) -> Catalog:
        return Catalog(
            *(
                table.dropDuplicates(PRIMARY_KEYS[name])
                for name, table in self.tables().items()
            )
        )

    def without_orphans(self) -> Catalog:
        child_tables = (
            semi_join(table, self.directories, ["index_id"])
            for table in (self.files, self.metadata)
        )
        return Catalog(self.directories, *child_tables)

    def orphans(self) -> DataFrame:
        """Return the file and metadata ``rows`` whose index is not registered, with a ``reason``."""
        unregistered = anti_join(self.rows(), self.directories, ["index_id"])
        return unregistered.withColumn("reason", lit("unregistered_index"))


def get_index_ids_for_op(calls: DataFrame, op: str) -> DataFrame:
    """Return the distinct non-null index ids of the calls with the given ``op``."""
    return (
        calls.filter((col("op") == op) & col("index_id").isNotNull())
        .select("index_id")
        .distinct()
    )


def register_indexes(directories: DataFrame, indexes: DataFrame) -> DataFrame:
    """Add each distinct ``index_id`` in ``indexes`` to the registry, flagging the additions with ``is_new``."""
    existing = directories.select("index_id", lit(False).alias("is_new"))
    incoming = indexes.filter(col("index_id").isNotNull()).select(
        "index_id", lit(True).alias("is_new")
    )
    return (
        existing.unionByName(incoming)
        .groupBy("index_id")
        .agg(bool_and("is_new").alias("is_new"))
    )


def call_rejection_reason() -> Column:
    """Return the reason a call is invalid, or null if it is well-formed."""
    is_write = col("op") == "write"
    return (
        when(col("index_id").isNull(), "null_index_id")
        .when(~col("op").isin(*CALL_OPS), "unknown_op")
        .when(is_write & col("path").isNull(), "null_path")
        .when(is_write & col("content").isNull(), "null_content")
    )


def get_valid_writes(calls: DataFrame) -> DataFrame:
    return calls.filter((col("op") == "write") & call_rejection_reason().isNull())


def get_invalid_writes(calls: DataFrame) -> DataFrame:
    """Return the writes with a null key or null content, deduplicated by ``seq``, with a ``reason``."""
    writes = calls.filter(col("op") == "write").withColumn(
        "reason", call_rejection_reason()
    )
    return writes.filter(col("reason").isNotNull()).dropDuplicates(["seq"])


def upsert_metadata(metadata: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert valid ``writes`` into ``metadata``, keeping the write with the highest ``seq`` per key.

    ``outcome`` records whether each entry was ``inserted``, ``replaced`` or left ``untouched``.
    """
    return overwrite_entries(
        init_upsert_state(metadata), latest(writes, FILE_KEY)
    ).drop("last_seq")


def init_upsert_state(metadata: DataFrame) -> DataFrame:
    """Deduplicate the entries and add the initial ``outcome`` and ``last_seq`` values."""
    entries = metadata.dropDuplicates(FILE_KEY)
    return entries.selectExpr(
        *FILE_KEY, "content", "'untouched' AS outcome", "bigint(NULL) AS last_seq"
    )


def overwrite_entries(entries: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply valid ``writes``, at most one per key, to ``entries`` and update ``outcome`` and ``last_seq``."""
    updates = writes.selectExpr(*FILE_KEY, "content AS written", "seq")
    return entries.join(updates, FILE_KEY, "full").selectExpr(
        *FILE_KEY,
        "coalesce(written, content) AS content",
        "if(outcome = 'untouched' AND written IS NOT NULL, 'replaced', coalesce(outcome, 'inserted')) AS outcome",
        "coalesce(seq, last_seq) AS last_seq",
    )


def lookup_metadata(metadata: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each row of ``keys`` with its ``content`` and a ``found`` flag."""
    entries = metadata.select(*FILE_KEY, "content").dropDuplicates(FILE_KEY)
    return lookup(keys, entries, FILE_KEY).withColumn(
        "found", col("content").isNotNull()
    )


def check_metadata_exists(metadata: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the distinct non-null ``keys`` with a ``present`` flag, without reading any content."""
    return flag_matches(
        keys.select(*FILE_KEY).dropna().distinct(), metadata, FILE_KEY, "present"
    )


def purge_metadata(metadata: DataFrame, indexes: DataFrame) -> DataFrame:
    """Remove the metadata entries that belong to ``indexes``."""
    return anti_join(metadata, indexes, ["index_id"]).dropDuplicates(FILE_KEY)


def cascade_delete(catalog: Catalog, indexes: DataFrame) -> Catalog:
    """Remove ``indexes`` from the catalog, along with their files and metadata."""
    remaining = (
        anti_join(table, indexes, ["index_id"]) for table in catalog.tables().values()
    )
    return Catalog(*remaining).without_repeats()


def audit_constraints(catalog: Catalog, writes: DataFrame) -> DataFrame:
    """Report SQL constraint violations as ``table_name, rule, index_id, path, n_rows``.

    The rules are ``not_null``, ``primary_key`` and ``foreign_key``. Pending ``writes`` may have duplicate keys.
    """

    def flag_rows(name: str, table: DataFrame) -> DataFrame:
        path = col("path") if "path" in table.columns else lit(None).cast("string")
        has_null = array_contains(
            array(*(isnull(column) for column in table.columns)), True
        )
        has_key = (
            concat(*PRIMARY_KEYS[name]).isNotNull()
            if name in PRIMARY_KEYS
            else lit(False)
        )
        return table.select(
            lit(name).alias("table_name"),
            "index_id",
            path.alias("path"),
            has_null.alias("has_null"),
            has_key.alias("has_key"),
        )

    tables = {**catalog.tables(), "writes": writes.select(*FILE_KEY, "content")}
    counts = (
        union_all(flag_rows(name, table) for name, table in tables.items())
        .groupBy("table_name", *FILE_KEY)
        .agg(
            count("*").alias("n_all"),
            count_if("has_null").alias("n_null"),
            count_if("has_key").alias("n_keyed"),
        )
    )
    violation_counts = {
        "not_null": col("n_null"),
        "primary_key": when(col("n_keyed") > 1, col("n_keyed")),
        "foreign_key": when(
            col("index_id").isNotNull() & ~col("registered"), col("n_all")
        ),
    }
    rules = array(
        *(
            struct(lit(rule).alias("rule"), n.alias("n_rows"))
            for rule, n in violation_counts.items()
        )
    )
    return (
        flag_matches(counts, catalog.directories, ["index_id"], "registered")
        .select("table_name", *FILE_KEY, inline(rules))
        .filter(col("n_rows") > 0)
        .select("table_name", "rule", *FILE_KEY, "n_rows")
    )


def diff_catalog_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``Catalog.rows`` snapshots and return each key's ``change`` and final ``content``."""
    keys = ["table_name", *FILE_KEY]
    old = before.selectExpr(*keys, "struct(content) AS old")
    new = after.selectExpr(*keys, "struct(content) AS new")
    change_expr = """
        CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' WHEN old = new THEN 'unchanged'
        ELSE 'updated' END AS change"""
    return old.join(new, keys, "full").selectExpr(*keys, change_expr, "new.content")


@dataclass(frozen=True)
class CatalogChanges:
    """The net changes from a batch of calls, in the order they must be applied, plus rejected and processed calls."""

    dropped: DataFrame
    purged: DataFrame
    opened: DataFrame
    written: DataFrame
    rejected: DataFrame
    seen: DataFrame

    def applied_to(self, catalog: Catalog) -> Catalog:
        """Apply the changes to ``catalog``, which must already be deduplicated."""
        directories = anti_join(catalog.directories, self.dropped, ["index_id"])
        files = anti_join(catalog.files, self.dropped, ["index_id"])
        retained_metadata = anti_join(
            catalog.metadata, self.dropped.union(self.purged), ["index_id"]
        )
        metadata = anti_join(retained_metadata, self.written, FILE_KEY).unionByName(
            self.written
        )
        return Catalog(directories.union(self.opened).distinct(), files, metadata)


def plan_catalog_changes(
    directories: DataFrame, calls: DataFrame, seen_calls: DataFrame
) -> CatalogChanges:
    """Compute the net effect of the calls not in ``seen_calls``, in ``seq`` order, given the ``directories`` registry.

    ``open`` registers an index, ``write`` upserts metadata for an index that is registered at that point,
    ``purge`` clears an index's metadata, and ``drop`` deletes the index and its contents. Calls are not replayed
    sequentially: a call's outcome depends only on the last preceding open or drop and on any later purge or drop.

    A call may arrive late, with a lower ``seq`` than some in ``seen_calls``. It is rejected as ``out_of_order`` only
    if the order matters: it is a purge or drop, or a newer call has reset its index or written its path.
    """
    op, seq = col("op"), col("seq")
    calls = anti_join(calls, seen_calls, ["seq"])
    validated = _with_rejection_reason(
        calls.withColumn("entry", when(op == "write", xxhash64("path"))), seen_calls
    )
    is_valid = col("reason").isNull()
    windowed = with_running_aggregates(
        validated.select(
            "index_id", "seq", when(is_valid, op).alias("op"), "entry", "reason"
        ).distinct(),
        ["index_id"],
        ["seq"],
        last_switch=RunningAggregate(
            "max", when(op.isin("open", "drop"), struct("seq", "op")), "before"
        ),
        next_drop=RunningAggregate("min", when(op == "drop", seq), "after"),
        next_purge=RunningAggregate("min", when(op == "purge", seq), "after"),
    )
    outcomes = materialize(
        flag_matches(windowed, directories, ["index_id"], "registered")
        .withColumn(
            "registered", coalesce(col("last_switch.op") == "open", "registered")
        )
        .withColumn(
            "reason",
            expr("if(op = 'write' AND NOT registered, 'unregistered_index', reason)"),
        )
    )
    effective_calls = outcomes.filter("reason IS NULL AND next_drop IS NULL")
    effective_writes = calls.join(
        effective_calls.filter("op = 'write' AND next_purge IS NULL"),
        "seq",
        "left_semi",
    )
    return CatalogChanges(
        dropped=get_index_ids_for_op(outcomes, "drop"),
        purged=get_index_ids_for_op(outcomes, "purge"),
        opened=get_index_ids_for_op(effective_calls, "open"),
        written=latest(effective_writes, FILE_KEY).select(*FILE_KEY, "content"),
        rejected=calls.join(
            outcomes.select("seq", "reason").dropna(), "seq"
        ).dropDuplicates(["seq"]),
        seen=outcomes.selectExpr(
            "seq",
            "index_id",
            "if(reason IS NULL, entry, NULL) AS entry",
            "(op IN ('purge', 'drop') OR op = 'open' AND NOT registered) IS TRUE AS resets",
        ),
    )


def _with_rejection_reason(calls: DataFrame, seen_calls: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each call, using only checks that are independent of the rest of the batch."""
    last_reset = expr("max(if(resets, seq, NULL)) AS last_reset")
    index_state = seen_calls.groupBy("index_id").agg(
        F.max("seq").alias("last_call"), last_reset
    )
    entry_state = seen_calls.groupBy("index_id", "entry").agg(
        F.max("seq").alias("last_write")
    )
    is_late = expr(
        "seq < if(op IN ('purge', 'drop'), last_call, greatest(last_reset, last_write))"
    )
    joined = lookup(
        lookup(calls, index_state, ["index_id"]), entry_state, ["index_id", "entry"]
    )
    return joined.withColumn(
        "reason", coalesce(call_rejection_reason(), when(is_late, "out_of_order"))
    )
