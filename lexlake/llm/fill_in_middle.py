"""Vectorized fill-in-the-middle (FIM) transform (Bavarian et al., 2022) and its inverse, on batches of bytes.

A text is split into prefix, middle and suffix, and the middle is moved to the end. All bytes in a part shift by the
same offset, so the cumulative sum of a difference array with one entry per part gives every byte's output position.
Scattering to those positions builds the outputs, and gathering from them restores the texts. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, conv, lit, sha2, substring

from lexlake.llm.corpus import select_texts
from lexlake.llm.word_cache import get_bytes_and_offsets, sliced
from lexlake.plans.tasks import map_batches

FIM_FORMATS = ("plain", "psm", "spm")
_PLAIN, _PSM, _SPM = range(3)
# Output order of prefix (0), middle (1) and suffix (2) for each format.
_PART_ORDER = np.array([[0, 1, 2], [0, 2, 1], [2, 0, 1]])


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings. Texts are split at ``unit`` (``line`` or ``character``) boundaries sampled from the seed and id.

    ``percent`` of the texts are transformed, and ``spm_percent`` of those put the suffix first. The ``sentinels``
    mark the start of the prefix, middle and suffix. They must not be able to overlap, or decoding would be ambiguous.
    """

    seed: int = 7
    percent: int = 100
    spm_percent: int = 50
    unit: str = "line"
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if self.unit not in ("line", "character"):
            raise ValueError(
                f"the unit must be 'line' or 'character', got {self.unit!r}"
            )
        has_substring = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        if has_substring or any(
            right.startswith(left[start:])
            for left, right in pairs
            for start in range(1, len(left))
        ):
            raise ValueError(f"the sentinels {self.sentinels} can overlap")


def apply_fim_transform(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return ``doc_id, n_units, form, prefix_chars, middle_chars, output`` per row, based only on its id and full text.

    The ``psm`` format writes prefix, suffix, middle and ``spm`` writes suffix, prefix, middle, each after its sentinel.
    Any part may be empty. A text that is null, empty, not sampled, or contains a sentinel stays ``plain``, with null
    lengths. Rows with the same id, including null, get the same random values, so duplicate rows give equal results.
    """

    def transform(
        doc_id: pa.Array, text: pa.Array, draws: pa.Array
    ) -> tuple[pa.Array, ...]:
        content, offsets = get_bytes_and_offsets(text)
        random_values = draws.flatten().to_numpy().reshape(-1, 4)
        formats = _choose_formats(
            text, random_values[:, 2], random_values[:, 3], config
        )
        is_char_start = (content & 0xC0) != 0x80
        n_units, part_offsets = _choose_split_offsets(
            _unit_start_mask(content, is_char_start, config.unit),
            offsets,
            random_values[:, :2],
        )
        n_chars = np.diff(
            np.append(0, np.cumsum(is_char_start, dtype=np.int32))[part_offsets]
        ).astype(np.int64)
        lengths = (
            pa.array(n_chars[:, part], mask=formats == _PLAIN) for part in (0, 1)
        )
        return (
            doc_id,
            n_units,
            pa.array(FIM_FORMATS).take(formats),
            *lengths,
            _encode_fim(content, part_offsets, formats, config),
        )

    schema = "doc_id bigint, n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return map_batches(
        select_texts(docs).withColumn("draws", _seeded_random_values(config.seed)),
        transform,
        schema,
    )


def restore(
    df: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_columns`` and the original ``text``, reconstructed from only ``form`` and ``output``.

    The text is null if the output is null, the format is unknown, or the sentinel positions do not match the format.
    """

    def transform(
        form: pa.Array, output: pa.Array, *passthrough: pa.Array
    ) -> tuple[pa.Array, ...]:
        return *passthrough, _decode_fim(
            output, pc.index_in(form, pa.array(FIM_FORMATS)), config
        )

    schema = (
        df.select(*keep_columns, col("output").alias("text"))
        .schema.toNullable()
        .toDDL()
    )
    inputs = (
        col(name).alias(f"_{index}")
        for index, name in enumerate(("form", "output", *keep_columns))
    )
    return map_batches(df.select(*inputs), transform, schema)


def _seeded_random_values(seed: int) -> Column:
    """Return the first four 32-bit words of the SHA-256 of ``<seed>:<doc_id>``, treating a null id as empty."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    return array(
        *(
            conv(substring(digest, 8 * word + 1, 8), 16, 10).cast("bigint")
            for word in range(4)
        )
    )


def _choose_formats(
    text: pa.Array,
    sample_draws: np.ndarray,
    format_draws: np.ndarray,
    config: InfillingConfig,
) -> np.ndarray:
    is_plain = (pc.binary_length(text).to_numpy() == 0) | (
        sample_draws % 100 >= config.percent
    )
    is_plain |= (_find_sentinel_offsets(text, config) >= 0).any(axis=1)
    return np.where(
        is_plain, _PLAIN, np.where(format_draws % 100 < config.spm_percent, _SPM, _PSM)
    )


def _find_sentinel_offsets(text: pa.Array, config: InfillingConfig) -> np.ndarray:
    """Return the byte offset of each sentinel's first occurrence in each text, or -1 if absent."""
    return np.column_stack(
        [pc.find_substring(text, sentinel).to_numpy() for sentinel in config.sentinels]
    )


def _sentinel_widths(formats: np.ndarray, config: InfillingConfig) -> np.ndarray:
    return np.outer(
        formats != _PLAIN, [len(sentinel.encode()) for sentinel in config.sentinels]
    )


def _unit_start_mask(
    content: np.ndarray, is_char_start: np.ndarray, unit: str
) -> np.ndarray:
    """Return a mask of the positions where a unit can start, with one entry per byte plus one for the batch end."""
    return (
        np.append(True, content == ord("\n"))
        if unit == "line"
        else np.append(is_char_start, True)
    )


def _choose_split_offsets(
    is_boundary: np.ndarray, offsets: np.ndarray, random_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's unit count and the four byte offsets that delimit its three parts."""
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    first_unit = np.searchsorted(boundaries, offsets)
    n_units = np.diff(first_unit)
    split_indices = first_unit[:-1, None] + np.sort(
        random_values % (n_units[:, None] + 1)
    )
    return n_units, np.column_stack(
        [offsets[:-1], boundaries[split_indices], offsets[1:]]
    )


def _output_byte_positions(
    lengths: np.ndarray, target_offsets: np.ndarray
) -> np.ndarray:
    """Return each byte's output position when consecutive parts of ``lengths`` bytes move to ``target_offsets``."""
    lengths, target_offsets = lengths[lengths > 0], target_offsets[lengths > 0]
    source_offsets = np.cumsum(lengths) - lengths
    deltas = np.ones(lengths.sum(), np.int32)
    deltas[source_offsets] += np.diff(target_offsets - source_offsets, prepend=1)
    return np.cumsum(deltas, out=deltas)


def _encode_fim(
    content: np.ndarray,
    part_offsets: np.ndarray,
    formats: np.ndarray,
    config: InfillingConfig,
) -> pa.Array:
    lengths = np.diff(part_offsets)
    widths = _sentinel_widths(formats, config)
    order = _PART_ORDER[formats]
    output_offsets = np.append(
        0, np.cumsum(np.take_along_axis(lengths + widths, order, 1))
    )
    sentinel_offsets = np.take_along_axis(
        output_offsets[:-1].reshape(-1, 3), np.argsort(order), 1
    )
    outputs = np.empty(output_offsets[-1], np.uint8)
    outputs[_output_byte_positions(lengths, sentinel_offsets + widths)] = content
    for part, sentinel in enumerate(map(str.encode, config.sentinels)):
        outputs[
            sentinel_offsets[formats != _PLAIN, part, None] + np.arange(len(sentinel))
        ] = np.frombuffer(sentinel, np.uint8)
    return sliced(outputs, output_offsets[::3]).view(pa.string())


def _decode_fim(
    output: pa.Array, format_indices: pa.Array, config: InfillingConfig
) -> pa.Array:
    is_valid = pc.and_(output.is_valid(), format_indices.is_valid()).to_numpy(False)
    output = output.fill_null("")
    formats = format_indices.fill_null(_PLAIN).to_numpy()
    content, offsets = get_bytes_and_offsets(output)
    widths = _sentinel_widths(formats, config)
    order = _PART_ORDER[formats]
    sentinel_offsets = _find_sentinel_offsets(output, config) * (widths > 0)
    output_offsets = np.column_stack(
        [np.take_along_axis(sentinel_offsets, order, 1), np.diff(offsets)]
    )
    lengths = np.take_along_axis(np.diff(output_offsets), np.argsort(order), 1) - widths
    is_valid &= (output_offsets[:, 0] == 0) & (lengths >= 0).all(axis=1)
    lengths[~is_valid] = 0
    gathered = content[
        _output_byte_positions(lengths, offsets[:-1, None] + sentinel_offsets + widths)
    ]
    restored = sliced(gathered, np.append(0, np.cumsum(lengths.sum(axis=1)))).view(
        pa.string()
    )
    return pc.if_else(is_valid, restored, None)
