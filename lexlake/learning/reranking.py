"""A linear re-ranking model trained on human relevance judgments."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    log1p,
    size,
    struct,
    when,
)

from lexlake.functions.bm25 import SCORE_DECIMALS, Bm25
from lexlake.functions.times import seconds_between
from lexlake.plans.joins import lookup
from lexlake.plans.scratch import materialize
from lexlake.schema import DOCUMENT_KEY, HIT_KEY, POSTING_LIST_KEY
from lexlake.search.index import SearchIndex
from lexlake.search.queries import analyze_queries, explode_clauses
from lexlake.search.scoring import with_posting_list_stats
from lexlake.sources.folders import Folder

_MODEL_FILE = "weights.json"
_AGE_SCALES_IN_DAYS = (30, 180, 365, 730)


def with_ranking_features(
    index: SearchIndex, pairs: DataFrame, date_field: str
) -> DataFrame:
    """Add a ``features`` struct to distinct (request, document) pairs, dropping those whose document does not exist.

    ``pairs`` has ``query_id, index_id, doc_id, query_text, requested_at``. The features are each field's BM25
    score and query term coverage, plus document freshness based on the stored ``date_field``.
    """
    index = index.covering(pairs)
    analyzed = analyze_queries(pairs, index.schema, keep=["doc_id"]).withColumn(
        "n_terms", size("terms")
    )
    clauses = materialize(explode_clauses(analyzed))
    postings, statistics = index.scoring_tables(clauses)
    weights = with_posting_list_stats(postings, postings, statistics).withColumn(
        "weight", expr(Bm25().weight())
    )
    text_features = {"share_of_query": count_distinct("term") / F.max("n_terms")}
    for name in index.schema.searchable:
        in_field = col("field") == name
        text_features[f"{name}_bm25"] = log1p(F.sum(when(in_field, col("weight"))))
        text_features[f"{name}_share_of_query"] = count_if(in_field) / F.max("n_terms")
        text_features[f"{name}_matches"] = bool_or(in_field).cast("double")
    matches = (
        lookup(clauses, weights, ["doc_id", *POSTING_LIST_KEY], "inner")
        .groupBy(*HIT_KEY)
        .agg(*(value.alias(name) for name, value in text_features.items()))
    )

    age_in_days = F.abs(seconds_between(col(date_field), col("requested_at"))) / 86_400
    features = {name: col(name) for name in text_features} | {
        "undated": isnull(date_field).cast("double")
    }
    for days in _AGE_SCALES_IN_DAYS:
        features[f"freshness_{days}d"] = greatest(1 - age_in_days / days, lit(0.0))
    feature_cols = (
        F.round(coalesce(value, lit(0.0)), SCORE_DECIMALS).alias(name)
        for name, value in features.items()
    )
    pairs_with_dates = lookup(
        pairs, index.documents.select(*DOCUMENT_KEY, date_field), DOCUMENT_KEY, "inner"
    )
    return pairs_with_dates.join(matches, HIT_KEY, "left").select(
        *pairs.columns, struct(*feature_cols).alias("features")
    )


def train_reranker(examples: DataFrame, model_dir: str) -> None:
    """Fit a single-pass ridge regression of ``grade`` on ``features`` and save the weights to ``model_dir``.

    With fewer than two distinct grades, the model falls back to summing the per-field BM25 features.
    """
    feature_names = examples.schema["features"].dataType.names
    if len(examples.select("grade").distinct().take(2)) < 2:
        weights = {name: float(name.endswith("_bm25")) for name in feature_names}
    else:
        vector = array_to_vector(
            array(*(col("features")[name] for name in feature_names))
        )
        model = LinearRegression(labelCol="grade", solver="normal", regParam=1e-3).fit(
            examples.select("grade", vector.alias("features"))
        )
        weights = {
            name: round(float(weight), SCORE_DECIMALS)
            for name, weight in zip(feature_names, model.coefficients)
        }
    Folder(examples.sparkSession, model_dir).create_json(_MODEL_FILE, weights)


def rerank(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``score`` column by applying the model in ``model_dir`` to ``features``; higher is better."""
    weights = Folder(examples.sparkSession, model_dir).read_json(_MODEL_FILE)
    return examples.withColumn(
        "score", sum(col("features")[name] * weight for name, weight in weights.items())
    )
