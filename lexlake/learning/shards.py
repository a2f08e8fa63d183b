"""Topical sharding for selective search (Kulkarni and Callan, 2015) using spherical k-means."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, array_distinct, concat_ws, lit

from lexlake.functions.text import tokens
from lexlake.operators.indexing import EVERY_DOCUMENT
from lexlake.plans.scratch import materialize
from lexlake.schema import DOCUMENT_KEY

# IDF floor for terms that appear in every document. It ensures that a text with no terms still has a
# non-zero vector, which cosine distance requires.
_MIN_WEIGHT = 1e-6


def train_shard_model(
    documents: DataFrame,
    fields: Sequence[str],
    model_dir: str,
    n_shards: int,
    n_features: int = 1 << 15,
    iterations: int = 12,
    seed: int = 1,
) -> DataFrame:
    """Cluster documents by the terms in ``fields``, save the model to ``model_dir``, and return ``shard`` assignments.

    The vocabulary is not pruned. Terms are hashed into ``n_features`` dimensions, so the model size is independent of
    the corpus. If ``documents`` is empty, no model is trained or saved.
    """
    hashing_tf = HashingTF(
        numFeatures=n_features, binary=True, inputCol="terms", outputCol="present"
    )
    term_vectors = materialize(
        hashing_tf.transform(_with_terms(documents, fields)).select(
            *DOCUMENT_KEY, "present"
        )
    )
    if term_vectors.isEmpty():
        return term_vectors.select(*DOCUMENT_KEY, lit(0).alias("shard"))

    idf_weights = np.maximum(
        IDF(inputCol="present").fit(term_vectors).idf.toArray(), _MIN_WEIGHT
    )
    idf_scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(idf_weights), inputCol="present", outputCol="features"
    )
    tfidf_vectors = idf_scaler.transform(term_vectors).drop("present")
    kmeans = KMeans(
        k=n_shards,
        distanceMeasure="cosine",
        maxIter=iterations,
        seed=seed,
        predictionCol="shard",
    )
    kmeans_model = kmeans.fit(tfidf_vectors)
    PipelineModel([hashing_tf, idf_scaler, kmeans_model]).save(model_dir)
    return kmeans_model.transform(tfidf_vectors).drop("features")


def route(df: DataFrame, fields: Sequence[str], model_dir: str) -> DataFrame:
    """Assign a ``shard`` to new documents or queries from their text ``fields``, using the model in ``model_dir``."""
    return (
        PipelineModel.load(model_dir)
        .transform(_with_terms(df, fields))
        .select(*df.columns, "shard")
    )


def _with_terms(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    terms = array_distinct(tokens(concat_ws(" ", *fields)))
    return df.withColumn("terms", array_append(terms, EVERY_DOCUMENT))
