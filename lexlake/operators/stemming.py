"""Stem documents and queries so that standard indexing and search match inflected forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from lexlake.functions.stemming import (
    DEFAULT_LANGUAGE,
    LATIN_LANGUAGES,
    accent_folded_tokens,
    stem_text_with_rules,
    stem_text,
)
from lexlake.plans.joins import lookup


def index_languages(
    documents: DataFrame, fields: Sequence[str], min_share: float = 0.02
) -> DataFrame:
    """Detect the ``language`` of each index's Latin-script text by stop word frequency.

    Detection is per index because queries are too short to classify and must be stemmed like the documents they
    search. Falls back to the default language if no language's stop words make up ``min_share`` of the tokens.
    """
    index_tokens = documents.select(
        "index_id",
        explode(accent_folded_tokens(concat_ws(" ", *fields))).alias("token"),
    )
    stop_word_shares = (
        struct(
            avg(rules.is_stop_word(col("token")).cast("int")).alias("share"),
            lit(code).alias("code"),
        )
        for code, rules in LATIN_LANGUAGES.items()
    )
    best_matches = index_tokens.groupBy("index_id").agg(
        greatest(*stop_word_shares).alias("best")
    )
    language = when(col("best.share") >= min_share, col("best.code")).otherwise(
        DEFAULT_LANGUAGE
    )
    return best_matches.select("index_id", language.alias("language"))


def stem_columns(
    df: DataFrame, columns: Sequence[str], languages: DataFrame
) -> DataFrame:
    """Stem the given text columns of documents or queries, and add their ``language``."""
    with_language = lookup(df, languages, ["index_id"]).fillna(
        {"language": DEFAULT_LANGUAGE}
    )
    return with_language.withColumns(
        {name: stem_text(name, col("language")) for name in columns}
    )


def stem_by_settings(
    df: DataFrame, columns: Sequence[str], settings: DataFrame, rules: DataFrame
) -> DataFrame:
    """Stem the given text columns like ``stem_columns``, but with custom analyzer settings per index.

    ``settings`` has each index's ``language`` and ``stop_words``, and ``rules`` has each language's ``step, suffix,
    replacement, min_stem``. Tokens are left unchanged for indexes without settings and languages without rules.
    """
    rule = struct(length("suffix").alias("length"), "suffix", "replacement", "min_stem")
    stemmers = (
        rules.groupBy("language", "step")
        .agg(sort_array(collect_set(rule), asc=False).alias("rules"))
        .groupBy("language")
        .agg(sort_array(collect_list(struct("step", "rules")))["rules"].alias("_steps"))
    )
    analyzers = lookup(settings, stemmers, ["language"]).selectExpr(
        "index_id", "stop_words AS _stop_words", "_steps"
    )
    stemmed_cols = {
        name: stem_text_with_rules(name, col("_stop_words"), col("_steps"))
        for name in columns
    }
    return (
        lookup(df, analyzers, ["index_id"]).withColumns(stemmed_cols).select(df.columns)
    )
