"""Tests for exact and near deduplication against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from lexlake.llm import hyperminhash, near_dedup
from lexlake.llm.bucket_links import find_bucket_components
from lexlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from lexlake.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_numbered_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table


def test_hash_collisions_do_not_merge_distinct_texts(large):
    texts = [f"text{i % 700}{' ' * (i // 700 + 1)}end" for i in range(1000)]
    groups_df = find_exact_duplicates(make_numbered_corpus(large, texts), hash_bytes=1)
    expected = [(i, i % 700, 2 if i % 700 < 300 else 1, i < 700) for i in range(1000)]
    assert (
        collect_sorted_rows(groups_df, "doc_id", "keep_id", "group_size", "kept")
        == expected
    )


def test_exact_dedup_keeps_one_row_per_text_with_null_or_duplicate_ids(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (None, "a b"),
        (9, "a\tb"),
        (9, "a  b"),
        (3, None),
        (4, ""),
        (5, long_text),
        (5, long_text),
        (5, "other"),
    ]
    rows += [
        (None, "alone"),
        (None, "alone"),
        (6, " a b"),
        (7, "A b"),
        (8, long_text + "."),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (3,),
        (5,),
        (5,),
        (6,),
        (7,),
        (8,),
        (9,),
    ]


def reference_components(texts, width):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, bool(words)))
        }

    shingles, labels = list(map(get_shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 5 * len(shingles[i] & shingles[j]) >= 4 * len(
            shingles[i] | shingles[j]
        ):
            merged_labels = {labels[i], labels[j]}
            labels = [
                min(merged_labels) if label in merged_labels else label
                for label in labels
            ]
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


@pytest.mark.parametrize(("session", "width"), [("spark", 5), ("large", 2)])
def test_near_duplicates_match_all_pairs_reference(session, width, request):
    rng = random.Random(1)
    base = generate_text(1, 120).split()
    chain_words = generate_text(2, 400).split()
    passage = generate_text(3, 100)

    def make_variant(n_edits):
        positions = rng.sample(range(len(base)), n_edits)
        return " ".join(
            f"new{rng.random()}" if pos in positions else word
            for pos, word in enumerate(base)
        )

    variants = [make_variant(rng.randint(0, 8)) for _ in range(150)]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    shared_passage_texts = [
        f"{passage} {generate_text(seed, rng.randint(5, 90))}"
        for seed in range(10, 160)
    ]
    threshold_texts = [
        generate_text(seed, size + width - 1)
        for seed in (4, 5, 6)
        for size in (4, 5, 40, 50)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        *variants,
        *chain,
        *shared_passage_texts,
        *threshold_texts,
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        make_numbered_corpus(request.getfixturevalue(session), texts),
        SimilarityConfig(width),
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == reference_components(texts, width)


def test_templated_texts_verify_few_candidate_pairs_without_repeats(spark, monkeypatch):
    rng = random.Random(1)
    original_confirm = near_dedup._confirm
    checked_pairs = []

    def confirm_spy(pairs, **kwargs):
        checked_pairs.extend(tuple(sorted(pair)) for pair in pairs.collect())
        return original_confirm(pairs, **kwargs)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    forms = [
        " ".join(f"field{field} value{rng.randrange(4)}" for field in range(40))
        for _ in range(600)
    ]
    long_text = generate_text(1, 60_000)
    texts = [
        *forms,
        *(f"{form[:-1]}9" for form in forms[:20]),
        long_text,
        f"{long_text} {generate_text(2, 3000)}",
    ]
    result_df = find_near_duplicates(
        with_conflicting_columns(make_numbered_corpus(spark, texts)),
        SimilarityConfig(2),
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == reference_components(texts, 2)
    assert 21 <= len(set(checked_pairs)) == len(checked_pairs) < len(texts)


def test_large_duplicate_bucket_with_outliers_needs_few_comparisons(spark):
    pair_counts = []

    def confirm(pairs):
        pair_counts.append(pairs.count())
        return pairs.filter(
            "node < 2000 AND neighbour < 2000 OR node + neighbour = 4003"
        )

    rows = [(1, node, 10, 12) for node in range(2003)]
    members_df = table(
        spark, "bucket bigint, node bigint, size bigint, largest_partner bigint", rows
    )
    assert collect_sorted_rows(
        find_bucket_components(members_df, confirm).groupBy("component").count(),
        "count",
    ) == [(2,), (2000,)]
    assert len(pair_counts) == 2 and sum(pair_counts) < 5 * len(rows)


@pytest.mark.parametrize("size", [20, 1000, 200_000])
def test_jaccard_estimates_are_unbiased_from_disjoint_to_equal_sets(size):
    rng = np.random.default_rng(1)
    for n_shared in (0, size // 2, size):
        unions = [
            rng.integers(0, 2**64, 2 * size - n_shared, np.uint64) for _ in range(20)
        ]
        left, right = (
            np.array([hyperminhash.sketch(np.sort(union[part])) for union in unions])
            for part in (slice(size), slice(-size, None))
        )
        estimates, _ = hyperminhash.estimate_jaccard(
            left, right, *[np.full(len(unions), size)] * 2
        )
        assert estimates.mean() == pytest.approx(n_shared / len(unions[0]), abs=0.03)


def test_bias_correction_matches_register_collision_rate():
    rng = np.random.default_rng(1)
    sizes = np.array([3000])
    registers = np.array(
        [
            hyperminhash.sketch(np.sort(rng.integers(0, 2**64, 3000, np.uint64)))
            for _ in range(300)
        ]
    )
    collision_rate = np.mean(
        [(registers[shift:] == registers[:-shift]).mean() for shift in range(1, 150)]
    )
    (self_similarity,), _ = hyperminhash.estimate_jaccard(
        registers[:1], registers[:1], sizes, sizes
    )
    assert 1 - self_similarity == pytest.approx(collision_rate, rel=0.15)
