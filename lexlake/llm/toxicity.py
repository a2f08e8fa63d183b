"""A toxicity classifier trained with positive-unlabelled (PU) learning, so no labelled negatives are needed."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, pmod, xxhash64

from lexlake.llm import pu_learning
from lexlake.llm.corpus import select_texts
from lexlake.llm.pu_learning import Examples
from lexlake.llm.word_features import N_SLOTS, FeatureCounts, FeatureSet
from lexlake.plans.joins import fetch, lookup
from lexlake.plans.scratch import materialize, scratch_scope
from lexlake.plans.sieve import BloomFilter
from lexlake.plans.tasks import map_batches, stream_batches

_SATURATION_WORDS = 50
_MIN_WINDOW_SIZE = 128
_MAX_DISCOUNT = 64
_EVIDENCE_THRESHOLD = math.log(N_SLOTS)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The model is fitted on all distinct texts and at most ``max_positives`` distinct positives.

    Every feature that is significantly overrepresented in the positives is selected. If there are fewer than
    ``min_features``, the next best candidates are added. A feature qualifies as a candidate if it occurs in at least
    a ``min_support`` fraction of the positives.

    The sampled positives' vectors are collected to the driver. Unlabelled vectors always stay on the executors.
    """

    max_positives: int = 10_000
    min_features: int = 16
    min_support: float = 0.002


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over hashed word and prefix features. ``weights`` has one entry per slot, followed by the bias."""

    slots: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` for every row, based only on its full text. Texts without words score lowest."""
        model = ToxicityModel(self.slots, self.weights)
        return map_batches(
            select_texts(docs),
            lambda doc_id, text: (doc_id, pu_learning.sigmoid(model.margins(text))),
            "doc_id bigint, score double",
        )

    def margins(self, batch: pa.Array) -> np.ndarray:
        """Return the maximum log-odds over each full text and its windows, so clean text cannot mask a toxic passage.

        Windows overlap by half and double in size until one covers the text. Long texts are more likely to contain a
        false positive, so a window's odds are divided by the number of windows of that size. The discount is capped
        because the odds are bounded: otherwise enough clean text would mask any passage.
        """
        hits = self._features.find(batch)
        margins = _counts_to_examples(hits.count()).margins(self.weights)
        window_size = _MIN_WINDOW_SIZE
        while window_size < hits.n_words.max(initial=0):
            for offset in (0, window_size // 2):
                rows, counts = hits.windows(window_size, offset)
                discount = np.minimum(
                    2 * hits.n_words[rows] / window_size, _MAX_DISCOUNT
                )
                np.maximum.at(
                    margins,
                    rows,
                    _counts_to_examples(counts).margins(self.weights)
                    - np.log(discount),
                )
            window_size *= 2
        return margins

    def examples(self, batch: pa.Array) -> Examples:
        return _counts_to_examples(self._features.count(batch))

    @cached_property
    def _features(self) -> FeatureSet:
        return FeatureSet(self.slots)


def estimate_class_prior(docs: DataFrame, labels: DataFrame) -> float:
    """Return the toxic fraction of the distinct texts covered by ``labels`` (``doc_id, toxic``), or 0 if none are."""
    hashes = select_texts(docs).select("doc_id", xxhash64("text").alias("hash"))
    labelled = lookup(
        hashes,
        labels.selectExpr("bigint(doc_id) AS doc_id", "toxic"),
        ["doc_id"],
        "inner",
    )
    return (
        labelled.groupBy("hash")
        .agg(F.max("toxic").alias("toxic"))
        .agg(avg("toxic"))
        .first()[0]
        or 0.0
    )


def train(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` is in ``confirmed`` as positives and all of ``docs`` as unlabelled data.

    ``prior`` is the toxic fraction of the distinct texts in ``docs``; see ``estimate_class_prior``. If there are no
    positives, or the prior is 0 or 1, the result is a constant model that predicts the prior. Null ids in
    ``confirmed`` are ignored.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior must lie between 0 and 1, got {prior}")
    odds = max(prior, 1e-9) / max(1 - prior, 1e-9)
    with scratch_scope():
        confirmed_ids = confirmed.selectExpr("bigint(doc_id) AS doc_id")
        confirmed_texts = materialize(
            fetch(select_texts(docs), confirmed_ids, ["doc_id"], "left_semi")
            .select("text")
            .distinct()
        )
        positives = _sample_texts(confirmed_texts, config.max_positives)
        if prior in (0, 1) or positives.isEmpty():
            return ToxicityModel(np.zeros(0, np.int64), np.array([math.log(odds)]))
        unlabelled = _deduplicate_texts(docs)
        slots = _select_feature_slots(positives, unlabelled, prior, config)
        examples = _collect_examples(
            _vectorize(positives, slots)
        ), _DistributedExamples.of(_vectorize(unlabelled, slots))
        return ToxicityModel(slots, pu_learning.fit(*examples, len(slots), prior))


def _counts_to_examples(feature_counts: FeatureCounts) -> Examples:
    """Convert counts to saturating term frequencies, so that incidental matches in long texts carry little weight."""
    rows, features, counts, n_words = feature_counts
    return Examples(
        len(n_words),
        rows,
        features,
        np.tanh(_SATURATION_WORDS * counts / n_words[rows]),
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return the distinct ``text`` values. A Bloom filter keeps nearly all unique texts out of the shuffle."""
    hashed = select_texts(docs).select("text", xxhash64("text").alias("hash"))
    duplicate_filter = BloomFilter.of(
        materialize(hashed.groupBy("hash").count().filter("count > 1")), "hash"
    )
    return (
        duplicate_filter.stopped(hashed, "hash")
        .select("text")
        .union(duplicate_filter.passed(hashed, "hash").select("text").distinct())
    )


def _sample_texts(texts: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct texts by hash. Prefiltering keeps the final sort small at any task count."""
    n_rows = texts.count()
    text_hash = xxhash64("text")
    if n_rows <= size:
        return texts
    candidates = texts.filter(pmod(text_hash, lit(n_rows)) < 2 * size)
    max_hash = (
        candidates.select(text_hash.alias("lot"))
        .orderBy("lot")
        .limit(size)
        .agg(F.max("lot"))
        .first()[0]
    )
    return candidates.filter(text_hash <= max_hash)


def _select_feature_slots(
    positives: DataFrame, docs: DataFrame, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Select the features most significantly overrepresented in the positives, among those that predict toxicity."""
    positive_freqs, n_positives = _count_document_frequencies(positives, None)
    may_be_significant = positive_freqs * math.log(1 / prior) >= _EVIDENCE_THRESHOLD
    slots = np.flatnonzero(
        (positive_freqs >= 2)
        & (may_be_significant | (positive_freqs >= config.min_support * n_positives))
    )
    corpus_freqs, n_docs = _count_document_frequencies(docs, slots)
    lift = positive_freqs[slots] / n_positives / (corpus_freqs / n_docs)
    is_predictive = prior * lift >= 0.5
    # Approximate negative log-probability that this many of a feature's documents are positives by chance.
    evidence = (positive_freqs[slots] * np.log(np.minimum(lift, 1 / prior)))[
        is_predictive
    ]
    n_features = max((evidence >= _EVIDENCE_THRESHOLD).sum(), config.min_features)
    return slots[is_predictive][np.argsort(-evidence, kind="stable")[:n_features]]


def _count_document_frequencies(
    docs: DataFrame, slots: np.ndarray | None
) -> tuple[np.ndarray, int]:
    """Return the document frequencies of ``slots`` (all slots if None) and the row count. Tasks pre-aggregate."""
    n_features = N_SLOTS if slots is None else len(slots)

    def count_partition(
        batches: Iterator[list[pa.Array]],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        features = FeatureSet(np.arange(N_SLOTS) if slots is None else slots)
        totals = np.zeros(n_features + 1, np.int64)
        for (text,) in batches:
            np.add.at(totals, features.count(text).features, 1)
            totals[-1] += len(text)
        yield np.flatnonzero(totals), totals[totals > 0]

    partial_sums = stream_batches(docs, count_partition, "feature bigint, n bigint")
    sums = partial_sums.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_features + 1, np.int64)
    totals[sums["feature"].to_numpy()] = sums["n"].to_numpy()
    return totals[:-1], int(totals[-1])


def _vectorize(docs: DataFrame, slots: np.ndarray) -> DataFrame:
    """Convert each ``text`` to a sparse vector with columns ``features, values``."""
    model = ToxicityModel(slots, np.zeros(len(slots) + 1))

    def vectorize_batch(text: pa.Array) -> list[pa.Array]:
        n_rows, rows, features, values = model.examples(text)
        offsets = np.searchsorted(rows, np.arange(n_rows + 1))
        return [
            pa.ListArray.from_arrays(offsets, array)
            for array in (np.int32(features), np.float32(values))
        ]

    return map_batches(
        docs.select("text"), vectorize_batch, "features array<int>, values array<float>"
    )


def _collect_examples(vectors: DataFrame) -> Examples:
    return _examples_from_lists(
        *(column.combine_chunks() for column in vectors.toArrow().columns)
    )


@dataclass(frozen=True)
class _DistributedExamples:
    """A table of ``features, values, count``. Tasks pre-aggregate the loss and gradient; only totals are collected."""

    vectors: DataFrame
    n_rows: int

    @classmethod
    def of(cls, vectors: DataFrame) -> _DistributedExamples:
        """Deduplicate and count the vectors. Most texts have no selected feature, so they collapse into one row."""
        vector_counts = materialize(vectors.groupBy("features", "values").count())
        return cls(vector_counts, vector_counts.agg(F.sum("count")).first()[0])

    def risk(self, weights: np.ndarray, label: int) -> tuple[float, np.ndarray]:
        n_rows = self.n_rows

        def sum_partition_risk(
            batches: Iterator[list[pa.Array]],
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            totals = np.zeros(len(weights) + 1)
            for features, values, count in batches:
                totals += np.append(
                    *_examples_from_lists(features, values).risk(
                        weights, label, count.to_numpy() / n_rows
                    )
                )
            yield np.flatnonzero(totals), totals[totals != 0]

        partial_sums = stream_batches(
            self.vectors, sum_partition_risk, "term bigint, total double"
        )
        sums = partial_sums.groupBy("term").agg(F.sum("total").alias("total")).toArrow()
        means = np.zeros(len(weights) + 1)
        means[sums["term"].to_numpy()] = sums["total"].to_numpy()
        return means[0], means[1:]


def _examples_from_lists(features: pa.Array, values: pa.Array) -> Examples:
    rows = np.repeat(np.arange(len(features)), features.value_lengths().to_numpy())
    return Examples(
        len(features), rows, features.flatten().to_numpy(), values.flatten().to_numpy()
    )
