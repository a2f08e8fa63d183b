"""Tests for exact and fuzzy matching of license notices."""

from __future__ import annotations

import random

import pytest

from lexlake.llm.licenses import LicenseNotice, find_notices
from tests.brute_force import edit_distance
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_numbered_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_notices_include_edit_distance_and_original_text_span(spark):
    # The misspellings are intentional.
    cases = {
        "🐋 Released UNDER the\n  MIT-License.": [
            ("mit", 0, 2, "UNDER the\n  MIT-License")
        ],
        "é undr the MIT licence": [("mit", 2, 1, "undr the MIT licence")],
        "ApacheLicense, Version 2.0": [("apache-2", 1, 0, "ApacheLicense, Version 2")],
        "cc by nc, CC-BY-NC-SA": [
            ("cc-by-nc", 0, 0, "cc by nc"),
            ("cc-by-nc", 0, 3, "CC-BY-NC"),
        ],
        "under the MPL license": [("mpl", 0, 0, "under the MPL license")],
        f"{generate_text(1, 200_000)} GNU Genral Public License": [
            ("gpl", 1, 200_000, "GNU Genral Public License")
        ],
        "Apache License, Version 1.1; acc by nce; under the table": [],
        "under the site license, or under the BSL license": [],
    }
    texts = list(cases)
    for row in find_notices(make_numbered_corpus(spark, texts)).collect():
        text = texts[row.doc_id]
        assert [
            (match.label, match.edits, match.word, text[match.start : match.end])
            for match in row.notices
        ] == cases[text]


def test_seed_filter_finds_all_matches_within_max_edit_distance(spark):
    rng = random.Random(1)
    notice = LicenseNotice("mit", "under the mit license", 3)

    def add_typos(phrase):
        for _ in range(rng.randint(0, 5)):
            pos = rng.randint(0, len(phrase))
            phrase = (
                phrase[:pos]
                + rng.choice(["", *"xeé "])
                + phrase[pos + rng.randint(0, 1) :]
            )
        return phrase

    def min_edit_distance(words):
        spans = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        return min(edit_distance(span, notice.phrase) for span in spans)

    texts = [
        f"{rng.choice(['', 'a the '])}{add_typos(notice.phrase)}{rng.choice(['', ' se e'])}"
        for _ in range(600)
    ]
    result_df = find_notices(make_numbered_corpus(spark, texts), [notice]).selectExpr(
        "doc_id", "array_min(notices.edits)"
    )
    distances = (min_edit_distance(text.split()) for text in texts)
    assert collect_sorted_rows(result_df) == [
        (doc_id, edits if edits <= 3 else None)
        for doc_id, edits in enumerate(distances)
    ]


def test_edge_case_rows_have_no_notices_and_invalid_phrases_are_rejected(spark):
    docs = with_conflicting_columns(
        corpus(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    assert collect_sorted_rows(find_notices(docs), "doc_id", "notices") == [
        (None, [])
    ] * 2 * len(EDGE_CASE_TEXTS)
    with pytest.raises(ValueError):
        find_notices(docs, [LicenseNotice("mit", "MIT", 0)])
