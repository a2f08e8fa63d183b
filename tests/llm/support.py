"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\r\n\v\f ",
        "one",
        "One  two",
        "a\x00b",
        "é É ß\u0085x",
        "🐋 クジラ море",
    ),
    *(
        "it's we're  'll ''s 1,000.5\n\n x \n",
        "a\nb\n\nc \n d\r\n",
        "x" * 3000,
        "same line\nsame line\nsame line",
    ),
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows)


def make_numbered_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return corpus(spark, enumerate(texts))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns to ``docs`` whose names collide with the operators' intermediate and output columns."""
    column_names = "key row rank kept hash ids length size node words score failures spans count _route _passed a.b".split()
    return docs.selectExpr(
        "*", *(f"map('clash', '{name}') AS `{name}`" for name in column_names)
    )
