"""Tests for SentencePiece encoding and decoding against the reference library and exhaustive search."""

from __future__ import annotations

import random
import struct
from functools import cache
from pathlib import Path

from sentencepiece import SentencePieceProcessor

from lexlake.llm.byte_bpe import resolve_tokenizer_path
from lexlake.llm.jobs import PIECE_MODEL
from lexlake.llm.piece_model import PieceModel
from lexlake.llm.sentence_pieces import decode, encode
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, table

MODEL_PATH = resolve_tokenizer_path(PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)


def test_token_ids_match_reference_and_round_trip(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aab  ee.-=\n\rthé語𝒳", k=rng.randint(1, 60)))
        for _ in range(2000)
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, " " * 70, generate_text(1, 100_000)]
        ),
        (None, "no id"),
        (4, "one"),
    ]
    encoded_df = encode(with_conflicting_columns(corpus(spark, rows)), MODEL_PATH)
    assert_same_rows(
        encoded_df.collect(),
        [
            (doc_id, REFERENCE_TOKENIZER.encode(text or ""), True)
            for doc_id, text in rows
        ],
    )
    assert_same_rows(
        decode(encoded_df, MODEL_PATH).collect(),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_literal_space_marker_is_flagged_as_lossy_and_edge_case_ids_decode(spark):
    assert collect_sorted_rows(
        encode(corpus(spark, [(1, "a▁b")]), MODEL_PATH), "round_trip"
    ) == [(False,)]
    edge_cases = [
        (0, None),
        (1, [1, 264, None, 2]),
        (2, [-1, 10**6]),
        (3, [REFERENCE_TOKENIZER.piece_to_id("<0xFF>")]),
    ]
    decoded_df = decode(
        table(spark, "doc_id bigint, ids array<int>", edge_cases), MODEL_PATH
    )
    assert [text.split() for _, text in collect_sorted_rows(decoded_df)] == [
        [],
        ["a"],
        ["⁇", "⁇"],
        ["�"],
    ]


def test_unigram_segmentation_maximizes_score():
    # Appending these bytes to the serialized model sets its type to unigram.
    model = PieceModel(Path(MODEL_PATH).read_bytes() + b"\x12\x02\x18\x01")

    @cache
    def max_score(word):
        prefixes = [
            word[:end] for end in range(1, len(word) + 1) if word[:end] in model.scores
        ]
        return max(
            (
                model.scores[prefix] + max_score(word[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    segmented = dict(
        model.segment({f"▁{word}" for word in generate_text(2, 2000).split()})
    )
    for word, ids in segmented.items():
        pieces = [
            REFERENCE_TOKENIZER.id_to_piece(token_id)
            for (token_id,) in struct.iter_unpack("<I", ids)
        ]
        assert "".join(pieces) == word and sum(
            map(model.scores.get, pieces)
        ) == max_score(word)
    assert segmented != dict(
        PieceModel(Path(MODEL_PATH).read_bytes()).segment(segmented)
    )


def test_each_trie_node_is_scored_once(monkeypatch):
    model = PieceModel(Path(MODEL_PATH).read_bytes())
    visited = []
    original_descend = model._descend

    def descend_spy(word, path):
        visited.extend(word[:end] for end in range(len(path), len(word) + 1))
        original_descend(word, path)

    monkeypatch.setattr(model, "_descend", descend_spy)
    words = ["▁searching", "▁sea", "▁whale", "▁search", "▁seal"]
    assert len(list(model.segment(words))) == len(words)
    assert visited == sorted(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )
