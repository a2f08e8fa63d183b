"""Jobs that train a model, save it to ``output_dir`` and apply it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from lexlake.functions.times import timestamp_ntz_literal
from lexlake.jobs.inputs import read_current_documents, build_feed_index
from lexlake.learning.aliases import learn_aliases
from lexlake.learning.categories import predict_categories, train_category_model
from lexlake.learning.reranking import with_ranking_features, rerank, train_reranker
from lexlake.learning.shards import train_shard_model
from lexlake.learning.synonyms import learn_synonyms
from lexlake.operators.stemming import stem_by_settings
from lexlake.plans.joins import lookup
from lexlake.plans.scratch import (
    frees_scratch,
    materialize,
    new_scratch_path,
    write_table,
)
from lexlake.plans.sizing import repartition_to_all_cores
from lexlake.schema import DOCUMENT_KEY, QUERY_KEY, TITLE_AND_BODY
from lexlake.search.evaluation import get_max_grades
from lexlake.sources.tables import read_tables

TRAINING_CUTOFF = datetime(2025, 3, 22)


@frees_scratch
def learned_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a re-ranker on graded searches before ``train_before`` and score the graded documents of later ones."""
    model_dir = output_dir or new_scratch_path(spark, "reranker")
    requests, labels = read_tables(
        spark, data_dir, "search_requests", "relevance_labels"
    )
    queries = requests.select(*QUERY_KEY, "query_text", "requested_at").distinct()
    labelled_pairs = materialize(
        lookup(get_max_grades(labels), queries, ["query_id"], "inner")
    )
    index = build_feed_index(spark, data_dir, published_at="timestamp_ntz")
    examples = materialize(with_ranking_features(index, labelled_pairs, "published_at"))
    is_training = col("requested_at") < timestamp_ntz_literal(train_before)
    train_reranker(examples.filter(is_training), model_dir)
    return rerank(examples.filter(~is_training).drop("grade"), model_dir).select(
        "query_id", "doc_id", "score"
    )


@frees_scratch
def category_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: datetime = TRAINING_CUTOFF,
    min_lift: float = 0.1,
    min_documents: int = 2,
) -> DataFrame:
    """Train a classifier on labelled documents sent before ``train_before`` and predict categories for the rest."""
    model_dir = output_dir or new_scratch_path(spark, "categories")
    documents = read_current_documents(spark, data_dir)
    is_labelled = coalesce("category", lit("")) != ""
    is_training = is_labelled & (col("sent_at") < timestamp_ntz_literal(train_before))
    train_category_model(
        documents.filter(is_training),
        TITLE_AND_BODY,
        model_dir,
        min_lift,
        min_documents,
    )
    text_columns = TITLE_AND_BODY.searchable
    inference_docs = documents.filter(~is_training).select(
        *DOCUMENT_KEY, *text_columns, is_labelled.alias("held_out")
    )
    return predict_categories(inference_docs, TITLE_AND_BODY, model_dir).select(
        *DOCUMENT_KEY, "held_out", "predicted"
    )


@frees_scratch
def topic_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = 24,
) -> DataFrame:
    """Cluster the documents of all indexes into topical shards so that a search only needs to scan a few of them."""
    model_dir = output_dir or new_scratch_path(spark, "shards")
    return train_shard_model(
        read_current_documents(spark, data_dir),
        TITLE_AND_BODY.searchable,
        model_dir,
        n_shards,
    )


@frees_scratch
def learned_synonyms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_similarity: float = 0.2,
    common_share: float = 0.002,
) -> DataFrame:
    """Write synonyms for query expansion: terms that users substitute in queries and that occur in similar contexts."""
    requests, fetches = read_tables(spark, data_dir, "search_requests", "doc_fetches")
    documents = read_current_documents(spark, data_dir)
    synonyms = learn_synonyms(
        documents,
        TITLE_AND_BODY,
        requests,
        fetches,
        "title",
        min_similarity,
        common_share,
    )
    return write_table(synonyms, output_dir or new_scratch_path(spark, "synonyms"))


@frees_scratch
def article_synonyms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Write synonymous stems learned from query reformulations and the articles that users opened afterwards."""
    articles, searches, *stemming_tables = read_tables(
        spark, data_dir, "articles", "article_searches", "index_languages", "stem_rules"
    )
    corpus = stem_by_settings(
        repartition_to_all_cores(articles, DOCUMENT_KEY),
        TITLE_AND_BODY.searchable,
        *stemming_tables,
    )
    reformulations = stem_by_settings(
        searches, ["query_text", "previous_text"], *stemming_tables
    )
    aliases = learn_aliases(
        corpus,
        TITLE_AND_BODY,
        reformulations.withColumnRenamed("fetched_doc_id", "doc_id"),
        min_similarity,
    )
    return write_table(aliases, output_dir or new_scratch_path(spark, "aliases"))
