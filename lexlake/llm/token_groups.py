"""Split two tokenizations of the same batch of texts into groups that cover the same byte spans."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexlake.llm.word_cache import get_bytes_and_offsets, sliced

# Separator after a serialized id: within a side, between sides, between groups, and at the end of a text.
_SEPARATORS = (",", "|", ";", "")


class TokenBatch(NamedTuple):
    """The token ids of a batch as one flat array, with the offsets that delimit each text."""

    ids: np.ndarray
    bounds: np.ndarray

    def spell(self, vocabulary: pa.Array, expected: pa.Array) -> np.ndarray:
        """Return a mask of the texts whose concatenated token bytes equal ``expected``."""
        data, offsets = get_bytes_and_offsets(vocabulary.take(self.ids))
        return pc.equal(
            sliced(data, offsets[self.bounds]), expected.cast(pa.binary())
        ).to_numpy(False)

    def only(self, mask: np.ndarray) -> TokenBatch:
        """Keep the tokens of the texts selected by ``mask``. The other texts become empty."""
        lengths = np.diff(self.bounds)
        return TokenBatch(
            self.ids[np.repeat(mask, lengths)], np.append(0, np.cumsum(lengths * mask))
        )

    def ends(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each token's end byte offset within the batch."""
        return np.cumsum(pc.binary_length(vocabulary).to_numpy()[self.ids])


class TokenGroups(NamedTuple):
    """Two tokenizations, with the index of each group's last token in both."""

    a: TokenBatch
    b: TokenBatch
    last_a: np.ndarray
    last_b: np.ndarray

    @classmethod
    def of(
        cls,
        a: TokenBatch,
        b: TokenBatch,
        vocabularies: Sequence[pa.Array],
        expected: pa.Array,
    ) -> TokenGroups:
        """Split at shared token boundaries. Drop all tokens of any text that either side fails to round-trip."""
        is_lossless = a.spell(vocabularies[0], expected) & b.spell(
            vocabularies[1], expected
        )
        a, b = a.only(is_lossless), b.only(is_lossless)
        ends_a = a.ends(vocabularies[0])
        ends_b = b.ends(vocabularies[1])
        end_counts = np.zeros(ends_a.max(initial=0) + 1, np.uint8)
        end_counts[ends_a] = 1
        end_counts[ends_b] += 1
        return cls(
            a,
            b,
            np.flatnonzero(end_counts[ends_a] == 2),
            np.flatnonzero(end_counts[ends_b] == 2),
        )

    def bounds(self) -> np.ndarray:
        """Return the offsets that delimit each text's groups."""
        return np.searchsorted(self.last_a, self.a.bounds)

    def links(self) -> np.ndarray:
        """Return one row per group, holding the ids of its last A and B tokens."""
        return np.column_stack([self.a.ids[self.last_a], self.b.ids[self.last_b]])

    def written(self) -> pa.Array:
        """Serialize each text's groups in the format ``a1,a2|b1;a3|b2,b3``."""
        sizes = np.column_stack(
            [np.diff(last, prepend=-1) for last in (self.last_a, self.last_b)]
        ).ravel()
        is_a = np.repeat(np.tile([True, False], len(self.last_a)), sizes)
        ids = np.empty(len(is_a), np.int32)
        separators = np.zeros(len(is_a), np.uint8)
        ids[is_a], ids[~is_a] = self.a.ids, self.b.ids
        separators[np.cumsum(sizes).reshape(-1, 2) - 1] = _SEPARATORS.index(
            "|"
        ), _SEPARATORS.index(";")
        text_offsets = self.a.bounds + self.b.bounds
        separators[text_offsets[text_offsets > 0] - 1] = _SEPARATORS.index("")
        number_strings = _build_number_strings(int(ids.max(initial=0)).bit_length())
        data, byte_offsets = get_bytes_and_offsets(
            number_strings.take(ids * len(_SEPARATORS) + separators)
        )
        return sliced(data, byte_offsets[text_offsets]).view(pa.string())


@lru_cache
def _build_number_strings(n_bits: int) -> pa.Array:
    return pa.array(
        [
            f"{number}{separator}"
            for number in range(1 << n_bits)
            for separator in _SEPARATORS
        ]
    )
