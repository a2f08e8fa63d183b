"""BM25 relevance scoring (Robertson and Zaragoza, 2009) and the sort order for scored rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

SCORE_DECIMALS = 6
# Inverse document frequency, computed from the df and n_docs columns.
IDF_SQL = "ln(1 + (n_docs - df + 0.5D) / (df + 0.5D))"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: ``k1`` controls term frequency saturation and ``b`` controls field length normalization."""

    k1: float = 1.2
    b: float = 0.75

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 1:
            raise ValueError(
                f"BM25 needs k1 >= 0 and 0 <= b <= 1, got k1={self.k1} and b={self.b}"
            )

    def weight(self) -> str:
        """Return SQL for a posting's score contribution (always positive), using tf, dl, rarity (IDF) and avgdl."""
        return f"rarity * {tf_saturation_sql(self.k1, self.b)}"


def tf_saturation_sql(
    k1: float | str, b: float | str, tf: str = "tf", dl: str = "dl"
) -> str:
    """Return SQL for the term frequency component of BM25. The parameters are numbers or column names."""
    k1, b = f"double({k1})", f"double({b})"
    return f"(({k1} + 1) * {tf} / ({tf} + {k1} * (1 - {b} + {b} * {dl} / avgdl)))"


def score_desc(score: str) -> Column:
    """Sort descending by the rounded score, so that floating-point summation order cannot break ties.

    Spark's ``round`` converts to decimal and would cost more than the scoring itself.
    """
    return expr(f"floor({score} * 1E{SCORE_DECIMALS} + 0.5D)").desc()
