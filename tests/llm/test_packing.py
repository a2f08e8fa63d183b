"""Tests for sequence packing against optimal and best-fit-decreasing references, and for its round trip."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from lexlake.llm.byte_bpe import token_ids
from lexlake.llm.packing import assemble_sequences, split_into_pieces, pack
from lexlake.llm.packing_plan import plan_packing, reduce_by_dominance
from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text
from tests.llm.test_token_store import VOCABULARY_PATH, ids_of
from tests.support import collect_sorted_rows, table


def min_sequence_count(lengths, capacity):
    @cache
    def solve(remaining, free_space):
        candidates = (i for i, length in enumerate(remaining) if length <= free_space)
        counts = [
            solve(remaining[:i] + remaining[i + 1 :], free_space - remaining[i])
            for i in candidates
        ]
        return (
            min(counts) if counts else len(remaining) and 1 + solve(remaining, capacity)
        )

    return solve(tuple(sorted(lengths)), 0)


def best_fit_decreasing(lengths, capacity):
    free_space_by_bin = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free_space for free_space in free_space_by_bin if free_space >= length),
            default=None,
        )
        if best_fit is not None:
            free_space_by_bin.remove(best_fit)
        free_space_by_bin.append((best_fit or capacity) - length)
    return len(free_space_by_bin)


def test_dominance_reduction_preserves_optimal_sequence_count():
    rng, fixed_sizes = random.Random(1), set()
    for _ in range(1500):
        lengths = [
            rng.randint(rng.choice([3, 8, 10]), rng.choice([16, 22, 40]))
            for _ in range(rng.randint(1, 9))
        ]
        fixed, remainder = reduce_by_dominance(Counter(lengths), 40)
        sequences, remaining = list(Counter(dict(fixed)).elements()), list(
            Counter(remainder).elements()
        )
        assert sorted([*remaining, *sum(sequences, ())]) == sorted(lengths) and all(
            sum(seq) <= 40 for seq in sequences
        )
        assert len(sequences) + min_sequence_count(remaining, 40) == min_sequence_count(
            lengths, 40
        ), lengths
        fixed_sizes.update(map(len, sequences))
    assert fixed_sizes == {1, 2, 3}


def test_plan_has_no_gaps_and_matches_best_fit_decreasing_count_on_remainder():
    rng = random.Random(1)
    for _ in range(100):
        counts = {
            rng.randint(1, 50): rng.randint(1, 30) for _ in range(rng.randint(0, 25))
        }
        sequences, placed_counts = defaultdict(list), Counter()
        for step in plan_packing(counts, 50):
            assert step.first_rank == placed_counts[step.length]
            placed_counts[step.length] = step.end_rank
            for i in range(step.end_rank - step.first_rank):
                offset = step.first_offset + i % step.per_sequence * step.length
                sequences[step.first_sequence + i // step.per_sequence] += range(
                    offset, offset + step.length
                )
        assert placed_counts == counts and sorted(sequences) == list(
            range(len(sequences))
        )
        assert all(
            slots == list(range(50))[: len(slots)] for slots in sequences.values()
        )
        fixed, remainder = reduce_by_dominance(counts, 50)
        assert len(sequences) == sum(dict(fixed).values()) + best_fit_decreasing(
            Counter(remainder).elements(), 50
        )


def test_plan_size_stays_bounded_for_large_corpus():
    rng = random.Random(1)
    assert (
        len(
            plan_packing(
                {
                    length: rng.randint(10**9, 10**10) // length
                    for length in range(1, 2049)
                },
                2048,
            )
        )
        < 20_000
    )


def test_packing_preserves_all_documents_and_splits_only_oversized_ones(large):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a " * 62 + "a", "a " * 63 + "a", generate_text(1, 3000)]
        ),
        *[(None, "hot")] * 500,
    ]
    pieces_df = split_into_pieces(token_ids(corpus(large, rows), VOCABULARY_PATH), 64)
    packed_df = pack(
        pieces_df.selectExpr(
            "*", "'clash' AS number", "'clash' AS offset", "map(1, 2) AS row"
        ),
        64,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= sum(len(ids_of(text)) for _, text in rows) // (4 * 64) + 2

    restored = defaultdict(bytes)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.doc_id is None or 4 * row.start == len(restored[row.doc_id])
        assert row.piece == 0 or row.length == 64
        restored[row.doc_id] += sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
    assert restored == {
        doc_id: ids_of(text) * (500 if doc_id is None else 1) for doc_id, text in rows
    }


def test_rejects_invalid_piece_lengths(spark):
    assert (
        collect_sorted_rows(
            split_into_pieces(
                table(spark, "doc_id bigint, ids binary", [(1, None), (2, b"")]), 8
            )
        )
        == []
    )
    for length in (None, 0, 9):
        with pytest.raises(ValueError, match="between 1 and 8"):
            pack(table(spark, "length bigint", [(length,)]), 8)
