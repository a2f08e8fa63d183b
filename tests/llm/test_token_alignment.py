"""Tests for token alignment against full-text encodings from both tokenizer libraries and in-memory counts."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lexlake.llm.byte_bpe import resolve_tokenizer_path
from lexlake.llm.jobs import BYTE_BPE, PIECE_MODEL
from lexlake.llm.token_alignment import TokenAligner
from lexlake.plans.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_numbered_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

A = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
A.encode_special_tokens = True
TOKENIZER_B = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
SIZE_COLUMNS = ["doc_id", "n_a", "n_b", "n_groups"]


@cache
def piece_bytes(number):
    piece = TOKENIZER_B.id_to_piece(number)
    return (
        bytes.fromhex(piece[3:5])
        if TOKENIZER_B.is_byte(number)
        else piece.replace("▁", " ").encode()
    )


def plain_groups(text):
    """Return a text's aligned groups as pairs of token ID lists. Byte-level BPE tokens use one character per byte."""
    ids_b = TOKENIZER_B.encode(text or "")
    if not text or b"".join(map(piece_bytes, ids_b)) != f" {text}".encode():
        return []
    encoded = A.encode(f" {text}", add_special_tokens=False)
    ids_a = encoded.ids
    index_a_by_offset = {
        offset: i
        for i, offset in enumerate(accumulate(map(len, encoded.tokens), initial=0))
    }
    offsets_b = accumulate(
        (len(piece_bytes(token_id)) for token_id in ids_b), initial=0
    )
    boundaries = [
        (index_a_by_offset[offset], i)
        for i, offset in enumerate(offsets_b)
        if offset in index_a_by_offset
    ]
    return [
        (ids_a[start[0] : end[0]], ids_b[start[1] : end[1]])
        for start, end in pairwise(boundaries)
    ]


def reference_scores(rows):
    grouped = [(doc_id, plain_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in grouped for a, b in groups)
    max_counts = Counter()
    for (_, b_id), n in counts.items():
        max_counts[b_id] = max(max_counts[b_id], n)
    for doc_id, groups in grouped:
        links = [(a[-1], b[-1]) for a, b in groups]
        n_a, n_b = (sum(len(group[side]) for group in groups) for side in (0, 1))
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        yield doc_id, n_a, n_b, len(groups), len(links), n_best, sum(
            map(counts.get, links)
        ), serialized


@pytest.fixture(scope="module")
def aligner(spark):
    return TokenAligner(
        spark, resolve_tokenizer_path(BYTE_BPE), resolve_tokenizer_path(PIECE_MODEL)
    )


def make_edge_case_rows():
    rng = random.Random(3)
    fragments = [
        *" \n\t\r'.,019",
        "  ",
        "the",
        "ing",
        "'s",
        "É",
        "ß",
        "🐋",
        "クジ",
        "мор",
        "\xa0",
        "\x00",
        "\ufffd",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)
    ]
    special_texts = [
        "<|endoftext|> <s></s><unk> <0x41>",
        "a ▁ marker",
        " leading",
        "trailing ",
        generate_text(1, 300_000),
    ]
    return [
        *enumerate([*EDGE_CASE_TEXTS, *special_texts, *random_texts]),
        (None, "no id"),
        (4, "one"),
        (4, "another text"),
    ]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(1, None), (2, "▁")], []],
    ids=["odd", "no tokens", "no rows"],
)
def test_groups_and_counts_match_reference(spark, aligner, rows):
    aligned_df = materialize(
        aligner.align(
            with_conflicting_columns(corpus(spark, rows)).selectExpr("*", "1 AS groups")
        )
    )
    scored_df = aligner.score(
        aligned_df, aligner.link_counts(aligned_df), [*SIZE_COLUMNS, "groups"]
    )
    assert_same_rows(
        collect_sorted_rows(
            scored_df, *SIZE_COLUMNS, "n_links", "n_best", "count_sum", "groups"
        ),
        reference_scores(rows),
    )


def test_one_to_one_groups_are_excluded_from_irregular_pairs(spark, aligner):
    texts = ["the house of the people", "1234 🐋 bakefihu"]
    aligned_rows = collect_sorted_rows(
        aligner.align(make_numbered_corpus(spark, texts)),
        "doc_id",
        "identical",
        "irregular",
    )
    for (_, identical, irregular), groups in zip(
        aligned_rows, map(plain_groups, texts), strict=True
    ):
        n_one_to_one = sum(len(a) == len(b) == 1 for a, b in groups)
        assert (len(identical), len(irregular)) == (
            4 * n_one_to_one,
            8 * (len(groups) - n_one_to_one),
        )
    assert aligned_rows[0][2] == b"" != aligned_rows[1][2]


def test_tied_pairs_are_all_marked_best_and_unseen_pairs_score_zero(spark, aligner):
    counts_df = aligner.link_counts(
        aligner.align(make_numbered_corpus(spark, ["12", "22", "13", "23", "23"]))
    )
    actual = {
        (A.id_to_token(a)[1:], TOKENIZER_B.id_to_piece(b)): stats
        for a, b, *stats in counts_df.collect()
    }
    assert actual == {
        ("12", "2"): [1, True],
        ("22", "2"): [1, True],
        ("13", "3"): [1, False],
        ("23", "3"): [2, True],
    }
    assert collect_sorted_rows(
        aligner.score(
            aligner.align(make_numbered_corpus(spark, ["23 13 44 the"])), counts_df
        )
    ) == [(0, 4, 1, 3)]


def test_count_table_size_is_bounded_by_vocabularies(aligner):
    assert aligner.max_pairs() < 500_000
