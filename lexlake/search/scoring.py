"""Scoring and top-k retrieval, based on summing posting weights per query and document.

``clauses`` has one row per query and posting list that it reads, and ``postings`` contains those lists in full.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import LongType

from lexlake.functions.bm25 import (
    IDF_SQL,
    SCORE_DECIMALS,
    Bm25,
    score_desc,
    tf_saturation_sql,
)
from lexlake.operators.indexing import with_average_length
from lexlake.plans.joins import fan_out, lookup, prefilter, union_all
from lexlake.plans.ranking import top_k
from lexlake.plans.scratch import materialize
from lexlake.plans.sizing import fits_broadcast
from lexlake.schema import DOCUMENT_KEY, HIT_KEY, POSTING_LIST_KEY, QUERY_KEY
from lexlake.search.tiles import WeightFactors, best_of_tiles

# Approximate cost of looking up one document in a posting list, relative to aggregating one posting.
LOOKUP_COST = 3
# Maximum number of (clause, posting) pairs to score with a join. Larger workloads use tiled scoring.
MAX_JOINED_PAIRS = 2_000_000

_ROUNDING_MARGIN = f"2E-{SCORE_DECIMALS}"
_LENGTH_STEPS = [2**power for power in range(11)]


@dataclass(frozen=True)
class Weighting:
    """A posting's contribution to a query's score, as SQL expressions over posting and clause columns.

    ``weight`` must be positive. If postings cover multiple versions of a document, the ``version`` columns
    distinguish them, and the ``applies`` predicate must match at most one version per query. ``cells`` is a pair
    of array expressions, one for the posting and one for the clause, that share exactly one element whenever
    ``applies`` is true; that element is added to the join key. ``factors`` is equivalent to ``weight`` and
    ``applies``, in the form required for tiled scoring.
    """

    weight: str
    applies: str = "true"
    version: Sequence[str] = ()
    cells: tuple[str, str] | None = None
    factors: WeightFactors | None = None


@dataclass(frozen=True)
class SearchPlan:
    """A top-k search plan over materialized ``postings`` and materialized ``clauses`` from ``defer_long_lists``.

    The clauses are broadcast if ``is_small`` is true. If ``defers`` is false, all posting lists are joined in
    full, in a single pass over the postings.
    """

    postings: DataFrame
    clauses: DataFrame
    is_small: bool
    weighting: Weighting
    k: int
    defers: bool = True

    @classmethod
    def of(
        cls,
        postings: DataFrame,
        clauses: DataFrame,
        weighting: Weighting,
        k: int,
        slack: float,
    ) -> SearchPlan:
        planned_clauses = materialize(defer_long_lists(clauses, slack))
        return cls(
            postings, planned_clauses, fits_broadcast(planned_clauses), weighting, k
        )

    def best_documents(self) -> DataFrame:
        """Return the top ``k`` hits, finding candidates in short posting lists and adding the deferred weights."""
        weight = self.weighting.weight
        version_key = [*DOCUMENT_KEY, *self.weighting.version]
        score = expr(f"sum({weight}) AS score")
        if not self.defers:
            return rank_hits(
                self._pairs(self.clauses, version_key).groupBy(*HIT_KEY).agg(score),
                self.k,
            )
        if self._needs_tiles():
            hits = best_of_tiles(
                self.postings,
                self.clauses,
                self.weighting.factors,
                self.weighting.version,
                self.k,
            )
            return rank_hits(hits, self.k)
        pairs = self._pairs(self.clauses.filter("NOT deferred"), version_key)
        candidates = (
            pairs.groupBy("query_id", *version_key, "is_final", "needed")
            .agg(score)
            .filter("score >= needed")
        )

        deferred_clauses = self.clauses.filter("deferred").drop("is_final", "needed")
        deferred_postings = prefilter(self.postings, deferred_clauses, POSTING_LIST_KEY)
        deferred_clauses = (
            broadcast(deferred_clauses) if self.is_small else deferred_clauses
        )
        rescored = (
            lookup(
                candidates.filter("NOT is_final"), deferred_clauses, QUERY_KEY, "inner"
            )
            .join(
                deferred_postings.hint("merge"), [*version_key, "field", "term"], "left"
            )
            .groupBy("query_id", *version_key)
            .agg(expr(f"max(score) + coalesce(sum({weight}), 0) AS score"))
        )
        return rank_hits(
            union_all([candidates.filter("is_final"), rescored]).select(
                *HIT_KEY, "score"
            ),
            self.k,
        )

    def _needs_tiles(self) -> bool:
        id_columns = self.postings.schema["doc_id"], self.clauses.schema["query_id"]
        if self.weighting.factors is None or any(
            column.dataType != LongType() for column in id_columns
        ):
            return False
        return (
            self.clauses.filter("NOT deferred").agg(F.sum("df")).first()[0] or 0
        ) > MAX_JOINED_PAIRS

    def _pairs(self, clauses: DataFrame, version_key: list[str]) -> DataFrame:
        dfs, join_keys = [self.postings, clauses], POSTING_LIST_KEY
        if cells := self.weighting.cells:
            dfs = [
                df.selectExpr("*", f"explode({array_expr}) AS cell")
                for df, array_expr in zip(dfs, cells)
            ]
            join_keys = [*join_keys, "cell"]
        return fan_out(
            *dfs, join_keys, version_key, self.is_small, rows_are_stored=True
        ).filter(self.weighting.applies)


def compute_posting_list_stats(
    postings: DataFrame, statistics: DataFrame, k: int = 1
) -> DataFrame:
    """Compute ``df``, ``n_docs``, ``rarity`` (IDF), ``avgdl`` and ``kth_length`` for each posting list.

    ``kth_length`` is an upper bound on ``dl / tf`` satisfied by at least ``k`` of the list's postings, or null.
    """
    cases = " ".join(
        f"WHEN count_if(dl <= {step} * tf) >= {k} THEN {step}" for step in _LENGTH_STEPS
    )
    stats = postings.groupBy(*POSTING_LIST_KEY).agg(
        expr("count(*) AS df"), expr(f"CASE {cases} END AS kth_length")
    )
    joined_stats = lookup(
        stats, with_average_length(statistics), ["index_id", "field"], "inner"
    )
    return joined_stats.selectExpr(
        *POSTING_LIST_KEY, "df", "n_docs", f"{IDF_SQL} AS rarity", "avgdl", "kth_length"
    )


def with_posting_list_stats(
    df: DataFrame, postings: DataFrame, statistics: DataFrame, k: int = 1
) -> DataFrame:
    """Join ``compute_posting_list_stats`` to clauses or postings. Clauses with no posting list are dropped."""
    return lookup(
        df,
        compute_posting_list_stats(postings, statistics, k),
        POSTING_LIST_KEY,
        "inner",
    )


def with_bm25_bounds(clauses: DataFrame, k1: float | str, b: float | str) -> DataFrame:
    """Add the ``ceiling`` and ``floor`` bounds for ``best_documents`` to clauses with posting list statistics."""
    return clauses.selectExpr(
        "* EXCEPT (kth_length)",
        f"rarity * ({k1} + 1) AS ceiling",
        f"rarity * {tf_saturation_sql(k1, b, tf='1', dl='kth_length')} AS floor",
    )


def sum_weights(postings: DataFrame, clauses: DataFrame, bm25: Bm25) -> DataFrame:
    """Return ``index_id, query_id, doc_id, score`` for every document in a query's posting lists."""
    pairs = fan_out(postings, materialize(clauses), POSTING_LIST_KEY, DOCUMENT_KEY)
    return pairs.groupBy(*HIT_KEY).agg(expr(f"sum({bm25.weight()}) AS score"))


def rank_hits(scores: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring hits per query with their ``rank``, breaking ties by lowest ``doc_id``."""
    return top_k(scores, ["query_id", "index_id"], [score_desc("score"), "doc_id"], k)


def best_documents(
    postings: DataFrame,
    clauses: DataFrame,
    weighting: Weighting,
    k: int,
    slack: float = 1.0,
) -> DataFrame:
    """Return the top ``k`` documents per query with exact scores: ``index_id, query_id, doc_id, score, rank``.

    Each clause provides its posting list length (``df``), an upper bound on its weights (``ceiling``), and a
    nullable lower bound on its top ``k`` weights (``floor``). Only a query's short posting lists are joined in
    full. The long lists selected by ``defer_long_lists`` are used only to finish scoring the resulting candidates.
    With ``slack=1`` the result is exact. With a higher value a document may be missed, but only if it scores less
    than ``slack`` times the last hit's score. ``postings`` is read multiple times and should be materialized.
    """
    return SearchPlan.of(postings, clauses, weighting, k, slack).best_documents()


def defer_long_lists(clauses: DataFrame, slack: float) -> DataFrame:
    """Mark each query's longest posting lists as ``deferred`` if their combined weight cannot reach the top k.

    Chooses the lowest-cost valid cutoff (MaxScore, Turtle and Flood, 1995). Queries with no valid cutoff are
    marked ``is_final``. ``needed`` is the minimum score from non-deferred lists for a document to remain a top-k
    candidate, and ``least`` is the minimum weight it needs from the clause's own list if it appears in that list.
    """
    by_query = "PARTITION BY query_id, index_id"
    longest_first = (
        f"{by_query} ORDER BY df DESC, field DESC, term DESC ROWS UNBOUNDED PRECEDING"
    )
    shorter_lists = f"{by_query} ORDER BY df, field, term ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    cutoffs = clauses.selectExpr(
        "*",
        f"count(*) OVER ({longest_first}) AS place",
        f"sum(ceiling) OVER ({longest_first}) AS reach",
        f"sum(df) OVER ({longest_first}) AS n_spared",
        f"sum(df) OVER ({shorter_lists}) AS n_found",
        f"max(floor) OVER ({shorter_lists}) AS bar",
    )
    savings = f"n_spared - {LOOKUP_COST} * place * n_found"
    is_valid = f"reach + {_ROUNDING_MARGIN} < {slack} * bar AND {savings} > 0"
    best = cutoffs.selectExpr(
        "*",
        f"max(if({is_valid}, ({savings}, place, reach, bar), NULL)) OVER ({by_query}) AS cut",
    )
    threshold = (
        f"coalesce(cut.bar, max(floor) OVER ({by_query}), 0) - {_ROUNDING_MARGIN}"
    )
    return best.selectExpr(
        *(name for name in clauses.columns if name not in ("ceiling", "floor")),
        "place <= coalesce(cut.place, 0) AS deferred",
        "cut IS NULL AS is_final",
        f"{threshold} - coalesce(cut.reach, 0) AS needed",
        f"{threshold} - sum(ceiling) OVER ({by_query}) + ceiling AS least",
    )
