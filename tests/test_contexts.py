"""Tests for context similarity between term pairs, using synthetic texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import pytest

from lexlake import TITLE_AND_BODY
from lexlake.learning import contexts
from lexlake.learning.synonyms import learn_synonyms
from lexlake.sources.tables import SCHEMAS
from tests.support import assert_same_rows, documents, measured_work, table

WORDS = [f"w{i}" for i in range(300)]


def generate_random_texts(n_texts):
    rng = random.Random(1)
    return [" ".join(rng.choices(WORDS, k=rng.randint(0, 20))) for _ in range(n_texts)]


def reference_cosine_similarities(tokenized_texts, pairs):
    term_counts = Counter(word for tokens in tokenized_texts for word in tokens)
    cooccurrences = Counter(
        (word, tokens[position + offset])
        for tokens in tokenized_texts
        for position, word in enumerate(tokens)
        for offset in (-2, -1, 1, 2)
        if 0 <= position + offset < len(tokens)
    )
    context_vectors = defaultdict(dict)
    n_tokens = term_counts.total()
    for (term, context), observed in cooccurrences.items():
        if observed >= 2 * (
            expected := 4 * term_counts[term] * (term_counts[context] / n_tokens)
        ):
            context_vectors[term][context] = (observed - expected) / math.sqrt(observed)
    for pair in pairs:
        left, right = (context_vectors[term] for term in pair)
        if dot_product := sum(
            left[context] * right[context] for context in left.keys() & right.keys()
        ):
            yield *pair, dot_product / math.hypot(*left.values()) / math.hypot(
                *right.values()
            )


@pytest.mark.parametrize(
    "limits", [{}, {"TOKENS_PER_SHARD": 50, "PAIRS_PER_TASK": 500}]
)
def test_cosine_similarities_match_reference_regardless_of_partitioning(
    large, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(contexts, name, limit)
    texts = [*generate_random_texts(400), None, "alone", "W1 w1 W1"]
    tokenized_texts = [(text or "").lower().split() for text in texts]
    pairs = list(combinations([*WORDS[:40], "alone", "unknown"], 2))
    similarities = contexts.compute_context_similarities(
        table(large, "term string, synonym string", pairs),
        table(large, "text string", [(text,) for text in texts]),
        table(
            large,
            "term string, count bigint",
            Counter(word for tokens in tokenized_texts for word in tokens).items(),
        ),
    )
    assert_same_rows(
        similarities.collect(), reference_cosine_similarities(tokenized_texts, pairs)
    )


def test_context_vectors_are_not_shuffled_per_term_pair(large):
    timestamp = datetime(2025, 3, 1)
    query_terms = list(enumerate(WORDS[:100]))
    requests = table(
        large,
        SCHEMAS["search_requests"],
        [(n, "a", n, word, timestamp, None, timestamp) for n, word in query_terms],
    )
    fetches = table(
        large,
        SCHEMAS["doc_fetches"],
        [(n, n, "a", 0, timestamp) for n, _ in query_terms],
    )
    corpus = documents(
        large,
        [
            ("a", doc_id, None, text)
            for doc_id, text in enumerate(generate_random_texts(800))
        ],
    )
    with measured_work(large) as metrics:
        n_pairs = (
            learn_synonyms(
                corpus, TITLE_AND_BODY, requests, fetches, min_similarity=0
            ).count()
            // 2
        )
    assert n_pairs == math.comb(100, 2) and metrics["rows_shuffled"] < 50 * n_pairs
