"""Tests for the quality report, filtering policies and rule ablations."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lexlake.llm.quality import (
    BASE,
    STANDARD,
    STRICT,
    QualityReport,
    QualityPolicy,
    drop_low_quality,
    compute_text_metrics,
)
from tests.llm.support import (
    corpus,
    make_numbered_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def reference_quality_metrics(text):
    def split_words(text):
        return re.findall(r"[^\x20\x09-\x0D]+", text)

    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall(r"[#*$%&|<>]", text)
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(
        st.sampled_from(
            ["a ", "a ", "a\n", "b ", "é#", "\n", "\r", "\x0b", "\x1c", " ", "🐋 "]
        ),
        max_size=60,
    )
)
def test_text_metrics_match_reference(parts):
    text = "".join(parts)
    assert compute_text_metrics(text.encode())[:5] == reference_quality_metrics(text)


def test_policies_and_ablations_require_only_stored_report(spark, root):
    # The low-quality texts are synthetic test data.
    words = generate_text(1, 80).split()
    low_quality_texts = [
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(words * 2),
        None,
        " ".join(words[:20]),
    ]
    QualityReport.build(
        make_numbered_corpus(spark, [generate_text(2, 80), *low_quality_texts]), root
    )
    report = QualityReport.open(spark, root)

    def get_passing_ids(policy):
        return [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                report.rows.filter(report.passes(policy)), "doc_id"
            )
        ]

    assert [get_passing_ids(policy) for policy in (BASE, STANDARD, STRICT)] == [
        [0, 1, 2, 5],
        [0, 5],
        [0],
    ]
    ablations = {
        row[:2]: row[2:] for row in report.ablations(STANDARD, STRICT).collect()
    }
    assert len(ablations) == len(STANDARD.rules) + len(STRICT.rules)
    assert ablations["standard-1", "symbols"] == (1, 1, 2, 3)
    assert ablations["standard-1", "shouting"] == (1, 0, 2, 2)
    assert ablations["strict-1", "short_text"] == (2, 1, 1, 2)
    with pytest.raises(ValueError, match="no bits"):
        report.passes(QualityPolicy("next", ("unheard_of",)))


def test_quality_filter_evaluates_each_row_independently(spark):
    cyrillic = generate_text(3, 40).translate(
        str.maketrans("abdefghiklmnoprstuvw", "абдефгхиклмнопрстувш")
    )
    rows = [
        (1, generate_text(1, 200_000)),
        (1, "junk"),
        (None, generate_text(2, 30)),
        (None, None),
        (2, ""),
        *[(3, cyrillic)] * 2,
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [(None,), (1,), (3,), (3,)]
