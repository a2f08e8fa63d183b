"""Streaming jobs over search requests. Every ``query_id`` is retained in state to deduplicate requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, pmod

from lexlake.functions.times import micros_between, start_of_hour, to_micros
from lexlake.operators.search_log import USER_KEY, merge_sessions
from lexlake.schema import QUERY_KEY
from lexlake.search.index import SearchIndex
from lexlake.search.ranked import batch_search
from lexlake.streaming.base import TableJob

# Salt the join key to reduce skew: a search's fetches are spread over this many buckets, and the search request is
# replicated to each of them.
_FETCH_SALT_BUCKETS = 4


class SearchJob(TableJob):
    """Maintains the ``answers`` table: the top-k hits for each deduplicated request, from a fixed index snapshot."""

    TABLES = {"answers": "query_id bigint, rank int, doc_id bigint, score double"}

    def __init__(
        self, spark: SparkSession, folder: str, index: SearchIndex, k: int = 10
    ):
        super().__init__(spark, folder)
        self._index, self._k = index, k

    def changes(self, requests: DataFrame) -> DataFrame:
        return requests.select(*QUERY_KEY, "query_text").dropDuplicates(["query_id"])

    def rows_for_tables(
        self, changes: DataFrame, batch_id: int
    ) -> dict[str, DataFrame]:
        return {"answers": batch_search(self._index, changes, self._k)}


class HourlyTrafficJob(TableJob):
    """Maintains the ``hourly`` table: requests, exact distinct users and late-logged requests per index and hour."""

    TABLES = {
        "hourly": "index_id string, hour_start timestamp_ntz, n_requests bigint, n_users bigint, n_late bigint"
    }
    OUTPUT_MODE = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after: timedelta = timedelta(hours=1),
    ):
        super().__init__(
            spark, folder, hourly=["latest", ["index_id", "hour_start"], "n_requests"]
        )
        self._late_after = late_after

    def changes(self, requests: DataFrame) -> DataFrame:
        """Aggregate hourly traffic, using one state row per user and hour so that no row holds a set of users."""
        is_late = micros_between(col("requested_at"), col("logged_at")) > to_micros(
            self._late_after
        )
        with_hour = requests.dropna(subset="index_id").withColumn(
            "hour_start", start_of_hour(col("requested_at"))
        )
        unique_requests = with_hour.select(
            *QUERY_KEY, "hour_start", is_late.alias("is_late")
        ).dropDuplicates(["query_id"])
        hourly_users = (
            with_hour.select(*USER_KEY, "hour_start").dropna().dropDuplicates()
        )
        return (
            unique_requests.unionByName(hourly_users, allowMissingColumns=True)
            .groupBy("index_id", "hour_start")
            .agg(
                count("query_id").alias("n_requests"),
                count("user_id").alias("n_users"),
                count_if("is_late").alias("n_late"),
            )
        )


class SessionizationJob(TableJob):
    """Maintains the ``sessions`` table. A late-arriving request may extend a session or merge two sessions.

    Spark's session windows emit no updates without a watermark. Instead, each micro-batch writes partial sessions for
    its new requests, and sessions within the inactivity gap are merged on read or during compaction.
    """

    TABLES = {"sessions": """
            index_id string, user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,
            n_requests bigint"""}

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder, sessions=["sessions", to_micros(gap)])
        self._gap = gap

    def changes(self, requests: DataFrame) -> DataFrame:
        return (
            requests.select("query_id", *USER_KEY, "requested_at")
            .dropna()
            .dropDuplicates(["query_id"])
        )

    def rows_for_tables(
        self, changes: DataFrame, batch_id: int
    ) -> dict[str, DataFrame]:
        event_time = col("requested_at")
        intervals = changes.withColumns(
            {
                "session_start": event_time,
                "session_end": event_time,
                "n_requests": lit(1),
            }
        )
        return {"sessions": merge_sessions(intervals, self._gap)}


class FetchAttributionJob(TableJob):
    """Maintains the ``pairs`` table: each fetch joined to its originating search, regardless of arrival order."""

    TABLES = {
        "pairs": "fetch_id bigint, query_id bigint, doc_id bigint, query_text string, wait_seconds double"
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_wait: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, folder)
        self._max_wait = max_wait

    def changes(self, requests: DataFrame, fetches: DataFrame) -> DataFrame:
        unique_requests = requests.select(
            *QUERY_KEY, "query_text", "requested_at"
        ).dropna(subset=QUERY_KEY)
        unique_requests = unique_requests.dropDuplicates(["query_id"]).withColumn(
            "salt", explode(lit(list(range(_FETCH_SALT_BUCKETS))))
        )
        unique_fetches = fetches.select(
            "fetch_id", *QUERY_KEY, "doc_id", "fetched_at"
        ).dropna(subset=QUERY_KEY)
        unique_fetches = unique_fetches.dropDuplicates(["fetch_id"]).withColumn(
            "salt", pmod(F.hash("fetch_id"), _FETCH_SALT_BUCKETS)
        )
        wait_micros = micros_between(col("requested_at"), col("fetched_at"))
        pairs = unique_fetches.join(unique_requests, [*QUERY_KEY, "salt"]).filter(
            wait_micros.between(0, to_micros(self._max_wait))
        )
        return pairs.withColumn("wait_seconds", wait_micros / 1e6)
