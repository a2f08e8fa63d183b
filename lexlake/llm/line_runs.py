"""An incremental index of which documents contain which lines, stored as LSM-style levels of sorted runs.

Each ``hash, witness`` entry pairs a line hash with the fingerprint of a document that contains the line. Once a line
is frequent, its entries collapse into one with a null ``witness``, which bounds the entries per line in a run.
All runs use the same bucketing, so neither compaction nor a join with a new batch shuffles them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, expr

from lexlake.plans.ranking import top_k
from lexlake.plans.sizing import get_shuffle_partitions
from lexlake.sources.bucketed import read_bucketed, union_bucketed, write_bucketed
from lexlake.sources.tables import empty_table
from lexlake.storage.commits import CommitLog


class LineRunStore:
    """Sorted runs stored under ``folder``. A line is frequent once it appears in ``min_documents`` documents.

    Each batch is written as a level-0 run, and every ``runs_per_level`` runs are compacted into one on the next level.
    A run is committed only after it is fully written, so an interrupted job can resume. The bucket count is fixed to
    the session's number of shuffle partitions when the store is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        runs_per_level: int = 4,
    ):
        if min_documents < 1 or runs_per_level < 2:
            raise ValueError(
                "min_documents must be at least 1, and runs_per_level at least 2"
            )
        self._spark = spark
        self._folder = folder
        self._log = CommitLog(spark, folder)
        self._min_documents = min_documents
        self._runs_per_level = runs_per_level
        initial_state = {
            "min_documents": min_documents,
            "n_buckets": get_shuffle_partitions(spark),
            "levels": [[]],
        }
        self._head = self._log.latest() or self._log.publish(
            None, "_create", initial_state
        )
        if (
            stored_min_documents := self._head.content["min_documents"]
        ) != min_documents:
            raise ValueError(
                f"the runs under {folder} count up to {stored_min_documents} documents, not {min_documents}"
            )

    @property
    def levels(self) -> list[list[str]]:
        """The names of the current runs, grouped by level."""
        return [list(level) for level in self._head.content["levels"]]

    def add(self, line_hashes: DataFrame, label: str) -> None:
        """Add a batch of ``hash, witness`` rows. The batch is skipped if ``label`` is already committed."""
        if not self._log.find(label):
            levels = self.levels
            levels[0].append(self._write(self.unrecorded(line_hashes)))
            self._publish(label, levels)
        self._compact()

    def unrecorded(self, line_hashes: DataFrame) -> DataFrame:
        """Return a batch's new entries, using sort-merge anti-joins to drop stored entries and known frequent lines.

        A document that reappears in a later batch is therefore counted once. Each line is first limited map-side to
        ``min_documents`` documents, which is enough to establish that it is frequent.
        """
        capped_entries = top_k(
            line_hashes.select("hash", "witness").distinct(),
            ["hash"],
            ["witness"],
            self._min_documents,
        )
        new_entries = self._collapsed(capped_entries)
        is_known = expr(
            "hash = known_hash AND (known_witness IS NULL OR witness = known_witness)"
        )
        for run in self._runs():
            new_entries = new_entries.join(
                run.toDF("known_hash", "known_witness").hint("merge"),
                is_known,
                "left_anti",
            )
        return new_entries

    def frequent(self) -> DataFrame:
        """Return the ``hash`` of each line that appears in at least ``min_documents`` indexed documents."""
        if not (runs := self._runs()):
            return empty_table(self._spark, "hash binary")
        flagged_hashes = (
            union_bucketed(runs)
            .groupBy("hash")
            .agg(expr(f"{self._is_frequent} AS is_frequent"))
        )
        return flagged_hashes.filter("is_frequent").select("hash")

    @property
    def _is_frequent(self) -> str:
        return f"count(witness) >= {self._min_documents} OR any(witness IS NULL)"

    def _collapsed(self, entries: DataFrame) -> DataFrame:
        fingerprints = expr(
            f"if({self._is_frequent}, NULL, collect_list(witness)) AS witnesses"
        )
        return (
            entries.groupBy("hash")
            .agg(fingerprints)
            .select("hash", explode_outer("witnesses").alias("witness"))
        )

    def _compact(self) -> None:
        while full_levels := [
            i for i, runs in enumerate(self.levels) if len(runs) >= self._runs_per_level
        ]:
            level, levels = full_levels[0], self.levels
            merged_run = self._write(
                self._collapsed(union_bucketed(map(self._read, levels[level])))
            )
            next_level_runs = levels[level + 1] if level + 1 < len(levels) else []
            levels[level : level + 2] = [], [*next_level_runs, merged_run]
            self._publish(f"_compact-{merged_run}", levels)

    def _runs(self) -> list[DataFrame]:
        return [self._read(name) for level in self.levels for name in level]

    def _read(self, name: str) -> DataFrame:
        return read_bucketed(self._spark, f"{self._folder}/runs/{name}")

    def _write(self, entries: DataFrame) -> str:
        name = uuid.uuid4().hex
        write_bucketed(
            entries,
            f"{self._folder}/runs/{name}",
            ["hash"],
            self._head.content["n_buckets"],
        )
        return name

    def _publish(self, label: str, levels: list[list[str]]) -> None:
        self._head = self._log.publish(
            self._head, label, self._head.content | {"levels": levels}
        )
