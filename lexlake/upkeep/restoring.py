"""Restore selected indexes from a backup, leaving all other indexes unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from lexlake.operators.catalog import CATALOG_SCHEMAS, register_indexes
from lexlake.plans.joins import anti_join_wide, anti_join, fetch, semi_join, prefilter
from lexlake.plans.scratch import materialize
from lexlake.schema import FILE_KEY
from lexlake.storage.backup import ENTRY_KEY, SOURCES, Backup, union_with_source
from lexlake.storage.table_store import TableStore


def open_live_tables(spark: SparkSession, root: str) -> TableStore:
    """Open a service's ``directories`` registry and its ``store`` and ``catalog`` entry tables."""
    entry_schemas = dict.fromkeys(SOURCES, CATALOG_SCHEMAS["metadata"])
    return TableStore(
        spark, root, {"directories": CATALOG_SCHEMAS["directories"], **entry_schemas}
    )


def restore_indexes(
    backup: Backup, live_tables: TableStore, indexes: DataFrame, label: str
) -> None:
    """Restore ``indexes`` (a materialized table) to exactly their backed-up entries and re-register them.

    Nothing is written unless the backup contains every index and its content passes checksum verification. Data files
    are committed first, followed by the metadata that references them in a second commit. Rerunning with the same
    ``label`` resumes an interrupted restore and is a no-op for a completed one.
    """
    if live_tables.is_published(label):
        return
    if missing_indexes := anti_join(indexes, backup.indexes(), ["index_id"]).take(5):
        raise LookupError(f"the backup lacks indexes such as {missing_indexes}")
    backup_checksums = backup.verify(indexes)
    if not live_tables.is_published(f"{label}-data"):
        _restore_files(
            backup,
            live_tables,
            indexes,
            backup_checksums.filter("source = 'store'"),
            f"{label}-data",
        )
    unaffected_entries = anti_join(live_tables.read("catalog"), indexes, ["index_id"])
    metadata = unaffected_entries.union(
        semi_join(backup.entries("catalog"), indexes, ["index_id"])
    )
    directories = register_indexes(live_tables.read("directories"), indexes)
    live_tables.commit(label, replace={"directories": directories, "catalog": metadata})


def compute_checksums(
    live_tables: TableStore, indexes: DataFrame, as_of: str | None = None
) -> DataFrame:
    """Return ``index_id, source, path, sha256`` for the live entries of ``indexes``, without shuffling content."""
    entries = prefilter(
        union_with_source({name: live_tables.read(name, as_of) for name in SOURCES}),
        indexes,
        ["index_id"],
    )
    return semi_join(
        entries.select(*ENTRY_KEY, sha2("content", 256).alias("sha256")),
        indexes,
        ["index_id"],
    )


def plan_restore_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two ``compute_checksums`` results, returning each entry's ``action`` to get from ``before`` to ``after``."""
    action_expr = """
        CASE WHEN old IS NULL THEN 'recreated' WHEN sha256 IS NULL THEN 'removed' WHEN old = sha256 THEN 'kept'
        ELSE 'overwritten' END AS action"""
    joined = before.withColumnRenamed("sha256", "old").join(after, ENTRY_KEY, "full")
    return joined.selectExpr(*ENTRY_KEY, action_expr, "sha256")


def _restore_files(
    backup: Backup,
    live_tables: TableStore,
    indexes: DataFrame,
    backup_checksums: DataFrame,
    label: str,
) -> None:
    """Copy only missing or corrupt files. Rewrite the store only if an existing file must be removed or overwritten."""
    actions = plan_restore_actions(
        compute_checksums(live_tables, indexes).filter("source = 'store'"),
        backup_checksums,
    )
    actions = materialize(actions.filter("action != 'kept'"))
    files_to_copy = fetch(backup.entries("store"), actions, FILE_KEY, "left_semi")
    if (stale_files := actions.filter("action != 'recreated'")).isEmpty():
        live_tables.commit(label, append={"store": files_to_copy})
    else:
        live_tables.commit(
            label,
            replace={
                "store": anti_join_wide(
                    live_tables.read("store"), stale_files, FILE_KEY
                ).unionByName(files_to_copy)
            },
        )
