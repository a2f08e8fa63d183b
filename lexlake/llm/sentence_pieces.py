"""SentencePiece encoding and decoding, each in a single pass without a shuffle."""

from __future__ import annotations

import struct
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from lexlake.llm.corpus import select_texts
from lexlake.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from lexlake.llm.word_cache import ID_TYPE, WordCache, get_bytes_and_offsets, sliced
from lexlake.plans.tasks import map_batches

# Serialized protobuf that overrides two settings when appended to a model file:
# normalizer_spec { add_dummy_prefix: false  remove_extra_whitespaces: false }
_KEEP_SPACES = bytes.fromhex("1a04 1800 2000")


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id, ids, round_trip`` for every row: the token ids, and whether decoding them restores the text.

    Each task normalizes its texts, splits them into boundary-marked words, and segments the distinct uncached words
    with ``PieceModel.segment``. Null and empty texts produce no ids. A round trip fails only if the model itself is
    lossy: it treats U+2581 as a space and may normalize the text. The model file only needs to exist on the driver.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def encode_batch(doc_id: pa.Array, text: pa.Array) -> tuple[pa.Array, ...]:
        codec = _get_codec(model.value)
        ids = codec.encode(text)
        return doc_id, ids, pc.equal(codec.decode(ids), text)

    return map_batches(
        select_texts(docs),
        encode_batch,
        "doc_id bigint, ids array<int>, round_trip boolean",
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``doc_id, ids`` rows into ``doc_id, text``.

    Control ids, null ids and null arrays produce no text. Out-of-vocabulary ids are treated as the unknown id, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    ids = coalesce(array_compact("ids"), array()).cast("array<int>")
    rows = encoded.select(
        col("doc_id").cast("bigint").alias("doc_id"), ids.alias("ids")
    )
    schema = "doc_id bigint, text string"
    return map_batches(
        rows, lambda doc_id, ids: (doc_id, _get_codec(model.value).decode(ids)), schema
    )


def encode_texts(model: bytes, text: pa.Array) -> pa.ListArray:
    """Encode texts inside a task with a serialized model, using the SentencePiece library for uncached words."""
    return _get_codec(model, _LibraryCodec).encode(text)


class _Codec:
    def __init__(self, model: bytes):
        self._model = PieceModel(model)
        self._words = WordCache(self._encode_words)
        self._surfaces = pa.array(self._model.surfaces(), pa.binary())
        self._prefix = (
            b" "
            if self._model.processor.normalize("a").startswith(WORD_BOUNDARY_MARKER)
            else b""
        )
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for left, right in {
            pair for piece in self._model.scores for pair in pairwise(piece.encode())
        }:
            self._separable[left, right] = False

    def encode(self, text: pa.Array) -> pa.ListArray:
        normalized = pa.array(
            map(self._model.processor.normalize, text.to_pylist()), pa.string()
        )
        ids, byte_offsets = get_bytes_and_offsets(
            self._words.encode(normalized, self._word_starts)
        )
        return pa.ListArray.from_arrays(
            byte_offsets // ID_TYPE.itemsize, ids.view("<i4")
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._model.processor.unk_id(),
        )
        content, byte_offsets = get_bytes_and_offsets(self._surfaces.take(valid_ids))
        list_offsets = ids.offsets.to_numpy()
        raw_texts = sliced(
            content, byte_offsets[list_offsets - list_offsets[0]]
        ).to_pylist()
        return pa.array(
            [
                text.removeprefix(self._prefix).decode(errors="replace")
                for text in raw_texts
            ],
            pa.string(),
        )

    def _word_starts(self, content: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that start a word.

        A word starts at each run of boundary markers, and at each character that no piece joins to the previous byte.
        """
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        starts = np.zeros(len(content), bool)
        starts[:-2] = (
            (content[:-2] == first) & (content[1:-1] == second) & (content[2:] == third)
        )
        starts[3:] &= ~starts[:-3]
        starts[1:] |= self._separable[content[:-1], content[1:]]
        return starts

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        decoded_words = [word.decode() for word in words]
        return list(map(dict(self._model.segment(decoded_words)).get, decoded_words))


class _LibraryCodec(_Codec):
    """Codec that segments uncached words with the SentencePiece library, several times faster than the Python search.

    Words are already normalized and boundary-marked when they reach the library.
    """

    def __init__(self, model: bytes):
        super().__init__(model)
        self._bare = SentencePieceProcessor(model_proto=model + _KEEP_SPACES)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        encoded = self._bare.encode([word.decode() for word in words], num_threads=1)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded]


@lru_cache(maxsize=1)
def _get_codec(model: bytes, kind: type[_Codec] = _Codec) -> _Codec:
    return kind(model)
