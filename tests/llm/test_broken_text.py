"""Tests for handling text with invalid UTF-8 bytes. The corrupted input is synthetic."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest

from lexlake.llm import sentence_pieces
from lexlake.llm.byte_bpe import token_ids, resolve_tokenizer_path
from lexlake.llm.jobs import BYTE_BPE, PIECE_MODEL
from lexlake.llm.licenses import find_notices
from lexlake.llm.toxicity import ToxicityModel
from tests.llm.support import make_numbered_corpus
from tests.support import table

INVALID_UTF8 = b"caf\xe9 \xff under the MIT license \xf0\x9f"
OPERATORS = {
    "pieces": partial(
        sentence_pieces.encode, model_path=resolve_tokenizer_path(PIECE_MODEL)
    ),
    "tokens": partial(token_ids, tokenizer_path=resolve_tokenizer_path(BYTE_BPE)),
    "licenses": find_notices,
    "toxicity": ToxicityModel(np.arange(1), np.ones(2)).score,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_is_decoded_as_replacement_characters(spark, name):
    invalid_docs = table(
        spark, "doc_id bigint, raw binary", [(0, INVALID_UTF8)]
    ).selectExpr("doc_id", "string(raw) AS text")
    sanitized_docs = make_numbered_corpus(
        spark, [INVALID_UTF8.decode(errors="replace")]
    )
    assert (
        OPERATORS[name](invalid_docs).collect()
        == OPERATORS[name](sanitized_docs).collect()
    )
