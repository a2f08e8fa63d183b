"""Tests for positive-unlabelled (PU) toxicity classification. The "toxic" words are synthetic and harmless."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lexlake.llm.jobs import toxicity_scores
from lexlake.llm.pu_learning import Examples, fit
from lexlake.llm.toxicity import TrainingConfig, train
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_numbered_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table


def examples(features):
    return Examples(
        len(features),
        np.arange(len(features)),
        np.array(features),
        np.ones(len(features)),
    )


def test_unlabelled_positives_score_high_despite_few_labels():
    unlabelled = examples([0] * 200 + [1] * 800)
    scores = unlabelled.scores(fit(examples([0] * 10), unlabelled, 2, prior=0.2))
    assert scores[:200].min() > 0.9 and scores[200:].max() < 0.1


def test_negative_class_risk_stays_non_negative_within_tolerance():
    positive = examples(list(range(20)))
    unlabelled = examples(list(range(20, 120)))
    weights = fit(positive, unlabelled, 120, prior=0.3)
    assert unlabelled.risk(weights, -1)[0] - 0.3 * positive.risk(weights, -1)[0] > -0.1


def test_stem_learned_from_few_positives_generalizes_to_unseen_forms(large):
    rng = random.Random(1)

    def make_text(doc_id):
        toxic_words = [
            f"Zorkl{generate_text(rng.random(), 1)}!"
            for _ in range(3 if doc_id % 5 == 0 else 0)
        ]
        return " ".join([generate_text(doc_id, 80), *toxic_words])

    edge_cases = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        (1, make_text(1)),
        (2001, generate_text(1, 200_000)),
    ]
    docs = with_conflicting_columns(
        corpus(
            large,
            [*((doc_id, make_text(doc_id)) for doc_id in range(1000)), *edge_cases],
        )
    )
    positives = corpus(
        large, [(doc_id, None) for doc_id in [*range(0, 300, 5), 0, None, -5]]
    )
    model = train(docs, positives, 0.2, TrainingConfig(max_positives=40))
    scores = model.score(docs).collect()
    assert len(scores) == 1000 + len(edge_cases) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert sorted(row.doc_id for row in scores if row.score >= 0.7) == list(
        range(0, 1000, 5)
    )


def test_scores_default_to_prior_without_labelled_positives(spark):
    docs = make_numbered_corpus(spark, ["some text", None])
    assert (
        collect_sorted_rows(train(docs, docs.limit(0), 0.25).score(docs), "score")
        == [(pytest.approx(0.25),)] * 2
    )
    with pytest.raises(ValueError):
        train(docs, docs, 1.5)


def get_flagged_ids(scores):
    return sorted(row.doc_id for row in scores.collect() if row.score >= 0.7)


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    rng = random.Random(2)
    toxic_words = ["".join(rng.choices("cjqxyz0123456789", k=9)) for _ in range(200)]
    toxic_texts = [
        f"{generate_text(doc_id, 10)} {toxic_words[doc_id % 200]}"
        for doc_id in range(2400)
    ]
    docs = make_numbered_corpus(
        spark,
        [*toxic_texts, *(generate_text(doc_id, 11) for doc_id in range(2400, 12_000))],
    )
    model = train(docs, docs.filter("doc_id < 2400"), 0.2)
    assert get_flagged_ids(model.score(docs)) == list(range(2400))


def test_duplicate_toxic_documents_do_not_change_scores(spark, root):
    unique_texts = [
        generate_text(doc_id, 80) + " zorkl grumph" * 2 * (doc_id % 10 == 0)
        for doc_id in range(1000)
    ]
    toxic_text = " ".join(f"{word}qx zorkl" for word in generate_text(-1, 400).split())

    def score_with_duplicates(n_copies):
        data_dir = f"{root}/{n_copies}"
        make_numbered_corpus(
            spark, [*unique_texts, *[toxic_text] * n_copies]
        ).write.parquet(f"{data_dir}/documents.parquet")
        labelled_ids = [*range(400), *range(1000, 1000 + n_copies)]
        labels = [
            (doc_id, 1, int(doc_id >= 1000 or doc_id % 10 == 0))
            for doc_id in labelled_ids
        ]
        table(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
            f"{data_dir}/labels.parquet"
        )
        return toxicity_scores(spark, data_dir).filter("doc_id <= 1000")

    scores = score_with_duplicates(1000)
    assert get_flagged_ids(scores) == list(range(0, 1001, 10))
    assert collect_sorted_rows(scores, "doc_id", "score") == collect_sorted_rows(
        score_with_duplicates(5), "doc_id", "score"
    )


def test_detects_toxic_passage_at_any_offset_in_long_clean_text(spark):
    def make_toxic_passage(seed):
        return " ".join(
            f"{generate_text(4 * seed + part, 20)} zorkl" for part in range(4)
        )

    docs = make_numbered_corpus(
        spark,
        [
            generate_text(doc_id, 84) if doc_id % 5 else make_toxic_passage(doc_id)
            for doc_id in range(1000)
        ],
    )
    model = train(docs, docs.filter("doc_id % 5 = 0 AND doc_id < 400"), 0.2)
    clean_words = generate_text(-1, 20_000).split()
    injected_texts = [
        " ".join(
            [*clean_words[:offset], make_toxic_passage(5000), *clean_words[offset:]]
        )
        for offset in (0, 90, 4060, 12_345, 20_000)
    ]
    low_density_text = " zorkl ".join(generate_text(seed, 4000) for seed in range(5))
    assert get_flagged_ids(
        model.score(
            make_numbered_corpus(
                spark, [*injected_texts, " ".join(clean_words), low_density_text, None]
            )
        )
    ) == [0, 1, 2, 3, 4]


def test_unlabelled_risk_includes_every_document_in_large_corpus(spark, monkeypatch):
    def count_docs_per_feature(positive, unlabelled, n_features, prior):
        # At zero weights, each document contributes half its feature value to the gradient. Here those values are 1.
        return 2 * 50_021 * unlabelled.risk(np.zeros(n_features + 1), -1)[1]

    monkeypatch.setattr("lexlake.llm.pu_learning.fit", count_docs_per_feature)
    docs = spark.range(50_021).selectExpr(
        "id AS doc_id", "concat(id, if(id % 7 = 0, ' zorkl', '')) AS text"
    )
    model = train(docs, docs.filter("doc_id % 497 = 0"), 1 / 7)
    assert model.weights[0] == pytest.approx(len(range(0, 50_021, 7)))


def reference_fit(positive, unlabelled, prior):
    """Fit a reference PU model on dense matrices whose last column is all ones (the intercept)."""

    def compute_risk_and_gradient(features, label):
        neg_margins = -label * features @ weights
        return np.log1p(np.exp(neg_margins)).mean(), -label * features.T @ (
            1 / (1 + np.exp(-neg_margins))
        ) / len(features)

    is_feature = np.arange(positive.shape[1]) < positive.shape[1] - 1
    weights, first_moment, second_moment = (
        np.where(is_feature, 0, np.log(prior / (1 - prior))),
        0,
        0,
    )
    for step in range(1, 41):
        (unlabelled_risk, unlabelled_grad), (pos_as_neg_risk, pos_as_neg_grad) = (
            compute_risk_and_gradient(unlabelled, -1),
            compute_risk_and_gradient(positive, -1),
        )
        negative_class_grad = unlabelled_grad - prior * pos_as_neg_grad
        gradient = (
            prior * compute_risk_and_gradient(positive, 1)[1] + negative_class_grad
            if unlabelled_risk >= prior * pos_as_neg_risk
            else -negative_class_grad
        )
        gradient = gradient + 1e-5 * weights * is_feature
        first_moment = (first_moment + gradient) / 2
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        weights = weights - (41 - step) / 40 * first_moment / (1 - 0.5**step) / (
            np.sqrt(second_moment / (1 - 0.9**step)) + 1e-9
        )
        weights = np.where(is_feature, np.maximum(weights, 0), weights)
    return weights


def test_distributed_fit_matches_dense_reference(large):
    # These words are too short to generate separate prefix features.
    rng = random.Random(3)
    toxic_words = ["zq", "xj", "qy"]
    tokenized_texts = [
        generate_text(seed, 20 + seed % 9).split()
        + rng.choices(toxic_words, k=2 * (seed % 5 == 0))
        for seed in range(600)
    ]
    features = np.array(
        [
            [
                *(
                    np.tanh(50 * words.count(toxic_word) / len(words))
                    for toxic_word in toxic_words
                ),
                1,
            ]
            for words in tokenized_texts
        ]
    )
    docs = make_numbered_corpus(large, map(" ".join, tokenized_texts))
    scores = train(
        docs, docs.filter("doc_id % 10 = 0"), 0.2, TrainingConfig(min_features=3)
    ).score(docs)
    expected = 1 / (
        1 + np.exp(-features @ reference_fit(features[::10], features, 0.2))
    )
    assert [score for _, score in collect_sorted_rows(scores)] == pytest.approx(
        expected, abs=1e-5
    )
