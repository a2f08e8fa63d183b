"""Document classification by weighted term voting.

The model is stored as a table, so neither the vocabulary nor the set of categories has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc

from lexlake.operators.indexing import extract_distinct_terms
from lexlake.plans.joins import lookup
from lexlake.plans.ranking import top_k
from lexlake.plans.scratch import write_table
from lexlake.schema import DOCUMENT_KEY, IndexSchema

# Scale votes to integers so that their sum does not depend on aggregation order.
_VOTE_SCALE = 1_000_000
_SMOOTHING_DOCUMENTS = 2


def train_category_model(
    labelled_docs: DataFrame,
    schema: IndexSchema,
    model_dir: str,
    min_lift: float = 0.1,
    min_documents: int = 2,
) -> None:
    """Train a classifier on documents labelled with a ``category`` and save it to ``model_dir``.

    A term's vote for a category is its lift: the smoothed ``P(category | term)`` minus the category's prior.
    Votes that do not exceed ``min_lift`` are dropped as noise, which leaves fewer than ``1 / min_lift`` votes per term
    and none for terms common to all categories. A vote also needs a support of at least ``min_documents`` documents.
    """
    category_sizes = labelled_docs.groupBy("category").agg(count("*").alias("n_docs"))
    category_sizes = write_table(category_sizes, f"{model_dir}/categories")
    priors = category_sizes.select(
        "category",
        (col("n_docs") / category_sizes.agg(F.sum("n_docs")).scalar()).alias("prior"),
    )
    joint_counts = (
        extract_distinct_terms(labelled_docs, schema, keep=["category"])
        .groupBy("term", "category")
        .count()
    )
    doc_frequencies = joint_counts.groupBy("term").agg(
        (F.sum("count") + _SMOOTHING_DOCUMENTS).alias("n_holders")
    )
    lift = col("count") / col("n_holders") - col("prior")
    votes = lookup(
        lookup(
            joint_counts.filter(f"count >= {min_documents}"), doc_frequencies, ["term"]
        ),
        priors,
        ["category"],
    )
    vote = F.round(lift * _VOTE_SCALE).cast("long").alias("vote")
    votes = votes.filter(lift > min_lift).select("term", "category", vote)
    votes.write.parquet(f"{model_dir}/votes")


def predict_categories(
    documents: DataFrame, schema: IndexSchema, model_dir: str
) -> DataFrame:
    """Add ``predicted`` using the model in ``model_dir``. Documents with no votes get the most common category."""
    spark = documents.sparkSession
    votes, category_sizes = (
        spark.read.parquet(f"{model_dir}/{name}") for name in ("votes", "categories")
    )
    vote_totals = (
        lookup(extract_distinct_terms(documents, schema), votes, ["term"], "inner")
        .groupBy(*DOCUMENT_KEY, col("category").alias("predicted"))
        .agg(F.sum("vote").alias("votes"))
    )
    predictions = top_k(
        vote_totals, DOCUMENT_KEY, [desc("votes"), "predicted"], 1
    ).select(*DOCUMENT_KEY, "predicted")
    most_common = (
        category_sizes.orderBy(desc("n_docs"), "category")
        .limit(1)
        .select("category")
        .scalar()
    )
    return documents.join(predictions, DOCUMENT_KEY, "left").withColumn(
        "predicted", coalesce("predicted", most_common)
    )
