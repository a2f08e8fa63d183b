"""Document tokenization with a byte-level BPE file from the ``tokenizers`` library."""

from __future__ import annotations

import codecs
import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32
from tokenizers import Tokenizer

from lexlake.llm.corpus import select_texts
from lexlake.llm.word_cache import ID_TYPE, WordCache
from lexlake.plans.tasks import map_batches

# The pre-tokenizer never splits these words, so they can go directly to the BPE model at a third of the cost.
_SINGLE_PRETOKEN_PATTERN = re.compile(" ?(?:[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+|[0-9]+)")
# A byte-level vocabulary maps printable bytes to their Latin-1 characters and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)


def token_ids(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Return ``doc_id, ids`` in input row order: each text's token ids followed by ``end_id``, as little-endian uint32.

    The ids match ``Tokenizer.encode(text, add_special_tokens=False)``. Special-token strings in a text are encoded
    as ordinary text. A null or empty text yields only ``end_id``. The tokenizer file is only needed on the driver.
    """
    encode = make_batch_encoder(docs.sparkSession, tokenizer_path, end_id)
    return map_batches(select_texts(docs), encode, "doc_id bigint, ids binary")


def make_batch_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[pa.Array, pa.Array], tuple]:
    """Build the ``doc_id, text`` batch encoder used by ``token_ids``, for tasks that process the ids further."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level(json.loads(definition))
    broadcast_definition = spark.sparkContext.broadcast(definition)
    end_bytes = np.array(end_id, ID_TYPE).tobytes()

    def encode(doc_id: pa.Array, text: pa.Array) -> tuple[pa.Array, pa.Array]:
        return doc_id, pc.binary_join_element_wise(
            _build_word_cache(broadcast_definition.value).encode(text, _word_starts),
            end_bytes,
            b"",
        )

    return encode


def encode_texts(definition: str, text: pa.Array) -> pa.Array:
    """Encode texts within a task, given the tokenizer JSON. Return little-endian uint32 ids without an end token."""
    return _build_word_cache(definition).encode(text, _word_starts)


def token_bytes(definition: str) -> list[bytes]:
    """Return the bytes of each token, indexed by token id, given the tokenizer JSON."""
    parsed = json.loads(definition)
    _require_byte_level(parsed)
    unicode_to_byte = {
        ord(character): byte for byte, character in enumerate(_BYTE_TO_UNICODE)
    }
    id_to_token = {
        token_id: token.translate(unicode_to_byte)
        for token, token_id in parsed["model"]["vocab"].items()
    }
    return [
        id_to_token.get(token_id, "").encode("latin-1", "replace")
        for token_id in range(max(id_to_token) + 1)
    ]


def replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    """Replace the ``ids`` column with its checksum, ``ids_crc32``."""
    return df.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def _require_byte_level(definition: dict) -> None:
    """Validate the tokenizer: pre-splitting texts into words is only safe if it splits at the same boundaries."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_supported
        or definition["normalizer"]
        or not all(token["special"] for token in definition["added_tokens"])
    ):
        raise ValueError(
            "expected a byte-level tokenizer without normalizer, prefix space or added ordinary tokens"
        )


@lru_cache(maxsize=1)
def _build_word_cache(definition: str) -> WordCache:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    apply_bpe = tokenizer.model.tokenize

    def encode_word(word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if _SINGLE_PRETOKEN_PATTERN.fullmatch(text):
            ids = [
                token.id
                for token in apply_bpe(
                    codecs.charmap_decode(word, None, _BYTE_TO_UNICODE)[0]
                )
            ]
        else:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    return WordCache(partial(map, encode_word))


def _word_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level pre-tokenizer always splits, based only on adjacent bytes."""
    is_letter = ((content | 0x20) - ord("a")) < 26
    is_visible = (content - ord("!")) < 94
    # U+00C0 to U+07FF contain no whitespace, so the second byte of these characters also counts as visible.
    is_visible[1:] |= (content[:-1] - 0xC3) < 0xE0 - 0xC3
    is_newline = content == ord("\n")
    is_start = np.zeros(len(content), bool)
    is_start[1:] = is_visible[:-1] & (is_newline | (content == ord(" ")))[1:]
    is_start[1:] |= is_letter[:-1] & ((content < 0x80) & ~is_letter)[1:]
    is_start[2:] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    return is_start
