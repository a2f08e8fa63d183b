"""Fuzzy matching of short license notices, tolerant of typos and OCR errors.

If a phrase is split into k + 1 parts, a match with at most k edits contains at least one part unchanged. The parts
are used as seeds for an exact search, so the expensive fuzzy match only runs in a small window around each seed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from string import ascii_uppercase
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from lexlake.llm.corpus import select_texts
from lexlake.plans.tasks import Rows, stream_rows


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license. Numbers in the phrase must match exactly because they denote versions.

    ``short_name`` must also match exactly, since a single edit could turn it into another word or license.
    """

    label: str
    phrase: str
    max_edits: int
    short_name: str | None = None

    def has_exact_parts_in(self, matched_text: str) -> bool:
        has_numbers = set(_NUMBER_PATTERN.findall(self.phrase)).issubset(
            _NUMBER_PATTERN.findall(matched_text)
        )
        return has_numbers and (
            self.short_name is None or f" {self.short_name} " in matched_text
        )


BASE_NOTICES = (
    LicenseNotice("mit", "under the mit license", 2, "mit"),
    LicenseNotice("apache-2", "apache license version 2", 2),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
)
# Standard wordings of common licenses. Abbreviations allow no edits because one letter can change the license.
NOTICES = (
    *BASE_NOTICES,
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("apache-2", "apache 2 0 license", 1),
    LicenseNotice("bsd", "under the bsd license", 1, "bsd"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("gpl", "gnu general public license", 2),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("mpl", "under the mpl license", 0),
    LicenseNotice("cc-by", "cc by 4 0", 0),
    LicenseNotice("cc-by", "creative commons attribution 4 0", 3),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike", 3),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial", 3),
    LicenseNotice("cc-by-nd", "cc by nd", 0),
    LicenseNotice("cc0", "cc0 1 0 universal", 1),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
)

_OUTPUT_SCHEMA = """
    doc_id bigint, n_words bigint,
    notices array<struct<label: string, phrase: string, edits: int, word: bigint, start: bigint, end: bigint>>"""
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NUMBER_PATTERN = re.compile("[0-9]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    ascii_uppercase.encode() + _SEPARATORS,
    ascii_uppercase.lower().encode() + b" " * len(_SEPARATORS),
)


class _NoticeMatch(NamedTuple):
    """A match in the normalized text. The span includes the leading and trailing space."""

    start: int
    end: int
    edits: int
    notice: LicenseNotice


def find_notices(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Return ``doc_id, n_words, notices`` for every row, in a single pass with no shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters. Matching ignores ASCII case and separators.
    Each match has a ``label``, a ``phrase``, the number of ``edits``, the index of its first ``word``, and its
    half-open span ``start, end`` in the original text. All positions are zero-based. A match is dropped if it
    overlaps one with fewer edits. Null and empty texts have no words and no notices.
    """
    for notice in notices:
        if _normalize_text(
            notice.phrase.encode()
        ) != f" {notice.phrase} " or not 0 <= 2 * notice.max_edits < len(notice.phrase):
            raise ValueError(
                f"{notice} needs lower-case words, and over two characters for each edit"
            )

    def scan_rows(rows: Rows) -> Rows:
        matcher = _NoticeMatcher(notices)
        for doc_id, text in rows:
            normalized = _normalize_text(text)
            yield doc_id, normalized.count(" ") - 1, list(
                _locate_matches(matcher.matches(normalized), normalized, text)
            )

    return stream_rows(select_texts(docs, "binary"), scan_rows, _OUTPUT_SCHEMA)


class _NoticeMatcher:
    def __init__(self, notices: Sequence[LicenseNotice]):
        self._patterns = {
            notice: regex.compile(
                f"(?b) (?! )(?:{regex.escape(notice.phrase)}){{e<={notice.max_edits}}}(?<! ) "
            )
            for notice in notices
        }
        seed_index = defaultdict(list)
        for notice in notices:
            bounds = [
                len(notice.phrase) * part // (notice.max_edits + 1)
                for part in range(notice.max_edits + 2)
            ]
            for start, end in zip(bounds, bounds[1:]):
                seed_index[notice.phrase[start:end]].append((notice, end))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seed_index.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def matches(self, normalized: str) -> list[_NoticeMatch]:
        candidates = {
            (notice, hit_end - end)
            for hit_end, entries in self._seeds.iter(normalized)
            for notice, end in entries
        }
        verified = {
            self._verify(normalized, notice, start) for notice, start in candidates
        } - {None}
        covered_positions: set[int] = set()
        selected = []
        for match in sorted(verified, key=lambda match: (match.edits, match)):
            span = range(match.start + 1, match.end - 1)
            if match.edits == 0 or covered_positions.isdisjoint(span):
                covered_positions.update(span)
                selected.append(match)
        return sorted(selected)

    def _verify(
        self, normalized: str, notice: LicenseNotice, start: int
    ) -> _NoticeMatch | None:
        """Return the best match near ``start``, the notice's expected position assuming no edits before the seed."""
        end = start + len(notice.phrase) + 2
        if start >= 0 and normalized[start:end] == f" {notice.phrase} ":
            return _NoticeMatch(start, end, 0, notice)
        match = self._patterns[notice].search(
            normalized, max(start - notice.max_edits, 0), end + notice.max_edits
        )
        if match is None or not notice.has_exact_parts_in(match[0]):
            return None
        return _NoticeMatch(*match.span(), sum(match.fuzzy_counts), notice)


def _normalize_text(text: bytes) -> str:
    """Lowercase ASCII letters and join the words with single spaces, adding a leading and trailing space."""
    return b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""]).decode(
        errors="replace"
    )


def _locate_matches(
    matches: list[_NoticeMatch], normalized: str, text: bytes
) -> Iterator[tuple]:
    if not matches:
        return
    spans = [
        word.span() for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
    ]
    first_word = position = 0
    for match in matches:
        first_word += normalized.count(" ", position, match.start)
        position = match.start
        last_word = first_word + normalized.count(" ", match.start, match.end) - 2
        yield match.notice.label, match.notice.phrase, match.edits, first_word, spans[
            first_word
        ][0], spans[last_word][1]
