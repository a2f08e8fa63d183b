"""Viterbi word segmentation for SentencePiece models, reusing computation across common prefixes."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

from sentencepiece import SentencePieceProcessor

WORD_BOUNDARY_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0


class PieceModel:
    """Vocabulary and scores of a unigram or BPE model.

    For a unigram model, the best path has the highest total score. BPE scores are merge ranks, so their sum is
    meaningless. However, a piece sequence is a valid BPE tokenization if and only if every adjacent pair is the BPE
    tokenization of its own characters (Berglund and van der Merwe, 2023). Allowing only those transitions leaves
    exactly one path to each prefix, so the same search reproduces the model's token ids.
    """

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        self.scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in regular_ids
        }
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.scores
        ):
            raise ValueError("the model has pieces that span words")
        self._ids = {
            processor.id_to_piece(piece_id): struct.pack("<I", piece_id)
            for piece_id in regular_ids
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)
        ]
        self._unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self._endings = {
            piece[start:] for piece in self.scores for start in range(1, len(piece))
        }
        self._may_follow = (
            None
            if _supports_nbest(processor)
            else lru_cache(1 << 18)(self._survive_merging)
        )

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each distinct boundary-marked word with its token ids, packed as little-endian uint32.

        Iterating in sorted order is a depth-first traversal of the words' trie. ``path`` holds the forward score and
        last piece of each node from the root to the current one, so each word only computes nodes not yet visited.
        """
        path: list[tuple[float, str]] = [(0.0, "")]
        previous = ""
        for word in sorted(words):
            common_prefix_len = 0
            for left, right in zip(previous, word):
                if left != right:
                    break
                common_prefix_len += 1
            del path[common_prefix_len + 1 :]
            self._descend(word, path)
            yield word, self._backtrack(path)
            previous = word

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes of each token id."""
        processor = self.processor

        def decode_piece(piece_id: int) -> bytes:
            if processor.is_byte(piece_id):
                return bytes([self._byte_ids.index(piece_id)])
            if processor.is_control(piece_id) or processor.is_unknown(piece_id):
                return processor.decode([piece_id]).encode()
            return (
                processor.id_to_piece(piece_id)
                .replace(WORD_BOUNDARY_MARKER, " ")
                .encode()
            )

        return list(map(decode_piece, range(len(processor))))

    def _descend(self, word: str, path: list[tuple[float, str]]) -> None:
        scores = self.scores
        suffixes = self._endings
        is_valid_transition = self._may_follow
        for end in range(len(path), len(word) + 1):
            best = None
            start = end - 1
            piece = word[start]
            score = scores.get(piece, self._unknown_score)
            while True:
                if score is not None:
                    forward_score, previous_piece = path[start]
                    if is_valid_transition is None:
                        if best is None or forward_score + score >= best[0]:
                            best = forward_score + score, piece
                    elif is_valid_transition(previous_piece, piece):
                        best = forward_score + score, piece
                        break
                if start == 0 or piece not in suffixes:
                    break
                start -= 1
                piece = word[start:end]
                score = scores.get(piece)
            path.append(best)

    def _backtrack(self, path: list[tuple[float, str]]) -> bytes:
        ids = []
        end = len(path) - 1
        while end:
            piece = path[end][1]
            ids.append(self._ids.get(piece) or self._fallback(piece))
            end -= len(piece)
        return b"".join(reversed(ids))

    def _fallback(self, character: str) -> bytes:
        """Encode an out-of-vocabulary character as byte ids, or as the unknown id if the model has no byte fallback."""
        ids = [self._byte_ids[value] for value in character.encode()]
        return (
            struct.pack("<I", ids[0])
            if self.processor.is_unknown(ids[0])
            else struct.pack(f"<{len(ids)}I", *ids)
        )

    def _survive_merging(self, left: str, right: str) -> bool:
        parts = list(left + right)
        while merges := [
            (self.scores[merged], -index)
            for index, merged in enumerate(map(str.__add__, parts, parts[1:]))
            if merged in self.scores
        ]:
            index = -max(merges)[1]
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])


def _supports_nbest(processor: SentencePieceProcessor) -> bool:
    """Return whether this is a unigram model, the only model type that supports n-best segmentation."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
