"""Tests for tokenization and round-tripping token IDs through seekable Zstandard files."""

from __future__ import annotations

import io
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from lexlake.llm.byte_bpe import token_ids, resolve_tokenizer_path
from lexlake.llm.jobs import BYTE_BPE
from lexlake.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from lexlake.llm.token_store import TokenStore
from lexlake.llm.word_cache import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_numbered_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

VOCABULARY_PATH = resolve_tokenizer_path(BYTE_BPE)
REFERENCE_TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)
REFERENCE_TOKENIZER.encode_special_tokens = True


def ids_of(text):
    return np.array(
        [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0],
        "<u4",
    ).tobytes()


def test_per_word_tokenization_matches_full_text_tokenization(spark):
    rng = random.Random(1)
    fragments = [
        *"aZs't1.,-  \n\n\t\r\x00\x1f\x7fé×÷߿語\u0085  ́🐋",
        "'re",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(20_000)),
    ]
    assert collect_sorted_rows(
        token_ids(make_numbered_corpus(spark, texts), VOCABULARY_PATH)
    ) == list(enumerate(map(ids_of, texts)))
    with pytest.raises(ValueError, match="byte-level"):
        token_ids(
            make_numbered_corpus(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_word_cache_eviction_does_not_change_results():
    cache = WordCache(
        lambda words: [word.upper() * 4 for word in words], max_bytes=3000
    )
    for seed in range(20):
        texts = [generate_text(seed, 50), "", generate_text(0, 5)]
        expected = [
            "".join(word.upper() * 4 for word in text.replace(" ", "| ").split("|"))
            for text in texts
        ]
        assert (
            cache.encode(pa.array(texts), lambda content: content == 32)
            .cast(pa.string())
            .to_pylist()
            == expected
        )


def test_store_writes_all_rows_in_order_and_supports_random_access(large, root):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (50, generate_text(1, 100_000)),
        (60, "twice"),
        (60, "twice"),
        (None, "last"),
    ]
    store = TokenStore(large, root)
    store.write(
        with_conflicting_columns(corpus(large, rows[::-1])),
        VOCABULARY_PATH,
        file_bytes=60,
    )
    encoded_docs = [ids_of(text) for _, text in rows]
    offsets = accumulate((len(ids) // 4 for ids in encoded_docs), initial=0)
    expected = [
        (row[0], offset, len(ids) // 4, ids)
        for row, offset, ids in zip(rows, offsets, encoded_docs)
    ]
    assert_same_rows(store.read_all().collect(), expected)

    files = sorted(Path(root).glob("tokens/*.zst"))
    concatenated = io.BytesIO(b"".join(file.read_bytes() for file in files))
    assert len(files) > 4
    assert zstandard.ZstdDecompressor().stream_reader(
        concatenated, read_across_frames=True
    ).read() == b"".join(encoded_docs)

    # Deliberately corrupt the first document's frame.
    files[0].write_bytes(b"\xff" + files[0].read_bytes()[1:])
    lookup_df = corpus(
        large, [(-2, None), (60, None), (60, None), (99, None), (None, None)]
    )
    assert_same_rows(
        store.read(lookup_df).collect(), [row for row in expected if row[0] in (-2, 60)]
    )
    with pytest.raises(PythonException, match="CorruptFileError"):
        store.read_all().collect()
    with pytest.raises(FileExistsError):
        store.write(lookup_df, VOCABULARY_PATH)


def test_frame_reader_detects_checksum_mismatch_and_truncation():
    content = random.Random(1).randbytes(64)
    stream = io.BytesIO()
    writer = FrameWriter(stream, level=1)
    writer.add(7, content)
    writer.finish()
    assert FrameReader(stream).read(0) == content
    with pytest.raises(CorruptFileError, match="checksum"):
        FrameReader(io.BytesIO(stream.getvalue().replace(content, content[::-1]))).read(
            0
        )
    with pytest.raises(CorruptFileError, match="seek table"):
        FrameReader(io.BytesIO(stream.getvalue()[:-1]))
