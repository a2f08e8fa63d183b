"""Line deduplication on a stream of newly crawled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexlake.llm.line_dedup import clean_batch
from lexlake.llm.line_runs import LineRunStore
from lexlake.streaming.base import TableJob


class LineDedupStream(TableJob):
    """Write incoming rows to the ``documents`` table, removing lines that are frequent as of the current batch.

    Each micro-batch is sort-merge anti-joined against the job's ``LineRunStore`` and added as a new run. A batch that
    Spark replays after a failure is indexed and written only once. Rows written before a line became frequent are not
    updated; run ``drop_frequent_lines`` on the full corpus to clean those. Nulls, empty texts and duplicate rows are
    handled as in that function: a repeated document is counted once, but cleaned and written again. Other columns are
    ignored.
    """

    TABLES = {
        "documents": "doc_id bigint, n_lines bigint, n_dropped bigint, text string"
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        runs_per_level: int = 4,
    ):
        super().__init__(spark, folder)
        self.runs = LineRunStore(
            spark, f"{folder}/lines", min_documents, runs_per_level
        )

    def changes(self, docs: DataFrame) -> DataFrame:
        return docs.select("doc_id", "text")

    def rows_for_tables(
        self, changes: DataFrame, batch_id: int
    ) -> dict[str, DataFrame]:
        return {"documents": clean_batch(self.runs, changes, f"batch-{batch_id}")}
