"""Edge-case tests for tokenization, postings and strict JSON parsing."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from lexlake import TITLE_AND_BODY, Field, IndexSchema
from lexlake.functions.text import highlight_terms, normalize_query, tokens
from lexlake.jobs.indexing import ATTRIBUTE_TYPES
from lexlake.operators.attributes import typed_fields
from lexlake.operators.indexing import build_postings
from lexlake.operators.manifests import summarize_manifests
from tests import brute_force
from tests.support import assert_same_rows, documents, collect_sorted_rows, table

EXPECTED_TOKENS = {
    None: [],
    "": [],
    "?! ...": [],
    "Eighty-four days_now, it's": ["eighty", "four", "days", "now", "it", "s"],
    "Café cafe\u0301": ["café", "cafe"],
    "МОРЕ🐋クジラ ½²": ["море", "クジラ", "½²"],
    "İstanbul": ["i\u0307stanbul"],
    "ΟΔΟΣ'Α": ["οδος", "α"],
}


def test_tokens_are_lowercase_alphanumeric_sequences(spark):
    texts_df = table(spark, "text string", [(text,) for text in EXPECTED_TOKENS])
    actual = texts_df.select("text", tokens("text"), normalize_query("text")).collect()
    assert [tuple(row) for row in actual] == [
        (text, terms, " ".join(terms)) for text, terms in EXPECTED_TOKENS.items()
    ]


def test_postings_include_every_token_of_long_text(spark):
    words = random.Random(1).choices([f"w{i}" for i in range(3000)], k=60_000)
    corpus_df = documents(spark, [("a", 1, None, " ".join(words))])
    assert dict(
        collect_sorted_rows(build_postings(corpus_df, TITLE_AND_BODY), "term", "tf")
    ) == Counter(words)

    positional_postings = build_postings(
        corpus_df, replace(TITLE_AND_BODY, positions=True)
    ).collect()
    assert {
        pos: row.term for row in positional_postings for pos in row.positions
    } == dict(enumerate(words))
    assert all(
        row.positions == sorted(row.positions) and row.tf == len(row.positions)
        for row in positional_postings
    )


def test_highlights_whole_words_only(spark):
    titles_df = table(spark, "title string", [("Sea-SEA  seas <i>",), ("",), (None,)])
    highlighted_df = titles_df.select(
        highlight_terms("title", lit(["sea", "i"]), "[", "]").alias("marked")
    ).select("marked.*")
    assert [tuple(row) for row in highlighted_df.collect()] == [
        ("[Sea]-[SEA]  seas <[i]>", 3),
        ("", 0),
        (None, 0),
    ]


# Synthetic test data, most of it intentionally invalid.
ATTRIBUTES = [
    *(
        None,
        "",
        " ",
        "null",
        "1",
        '"{}"',
        "[]",
        "[{}]",
        "{}",
        ' {"tier": "a"}\n',
        "\ufeff{}",
        "tier=free",
    ),
    *(
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        '{},{"_seal":"x"}]}',
        "{'tier': 'a'}",
        '{"a": NaN}',
        '{"a": 01}',
    ),
    *(
        '{"tier": "a",}',
        '{tier: "a"}',
        '{"tier": "a\tb"}',
        '{"tier": "\\x"}',
        '{"a": 1 /* note */}',
    ),
    *(
        '{"tier": 1}',
        '{"tier": null}',
        '{"Tier": 1}',
        '{"tier": "\\u00fc\\ud83d\\udc0b\\n"}',
        '{"tier": ""}',
    ),
    *(
        '{"pages": "1"}',
        '{"pages": 1.0}',
        '{"pages": 1e2}',
        '{"pages": -0}',
        '{"pages": true}',
    ),
    *(
        '{"pages": 9223372036854775807}',
        '{"pages": 9223372036854775808}',
        '{"pages": -9223372036854775808}',
    ),
    *(
        '{"tags": []}',
        '{"tags": "a"}',
        '{"tags": "[]"}',
        '{"tags": ["b", "a", "b"]}',
        '{"tags": ["a", null]}',
    ),
    *(
        '{"tags": ["a", 1]}',
        '{"tags": [["a"]]}',
        '{"tags": {}}',
        '{"owner": {"tier": 1, "tier": 2}}',
    ),
    *(
        '{"pages": "x", "pages": 3}',
        '{"tier": "a", "tier": null}',
        '{"tier": {"a": 1, "a": 2}}',
        '{"_seal": [1]}',
    ),
    *(
        '{"tier":{"a":1,"a":2},"tier":"x"}',
        '{"n": %s, "tier": "%s"}' % ("1" * 1500, "2" * 50),
        '{},"seal"]}',
    ),
    *(
        '{"pages": %s}' % ("1" * 1500),
        '{"n": 0.%s}' % ("1" * 1500),
        '{"tier": "~\\"{"}',
        '{"t\\u0069er": "a"}',
    ),
]


def test_attribute_parsing_matches_strict_json_parser(spark):
    valid_json = (
        '{"tier": "a", "pages": 12, "tags": ["x", "y"], "more": {"k": [1.5, null]}}'
    )
    texts = [
        *ATTRIBUTES,
        *(
            valid_json[:pos] + valid_json[pos + n_chars :]
            for pos in range(len(valid_json))
            for n_chars in (1, 2, 99)
        ),
    ]
    df = table(
        spark,
        "index_id string, doc_id bigint, attrs string",
        [("a", *row) for row in enumerate(texts)],
    )
    for row in typed_fields(df, "attrs", ATTRIBUTE_TYPES).collect():
        text = texts[row.doc_id]
        assert (
            row.status,
            row.tier,
            row.pages,
            row.tags,
        ) == brute_force.parse_attributes(text), text
        assert row.rejected_text == (None if row.status == "ok" else text)


def test_manifest_parsing_tolerates_invalid_counts_and_duplicate_keys(spark):
    # Synthetic test data.
    contents = {
        "repeated name": b'{"segments":[{"segment_id":"a","max_doc":{"x":1,"x":2}}]}',
        "long number": b'{"segments":[{"segment_id":"a","max_doc":%s}]}'
        % (b"9" * 1500),
        "last counts": b'{"segments":1,"segments":[{"segment_id":{"x":1,"x":2},"segment_id":"a"}]}',
    }
    entries = [
        (index_id, "meta.json", content) for index_id, content in contents.items()
    ]
    metadata_df = table(spark, "index_id string, path string, content binary", entries)
    summary_df = summarize_manifests(metadata_df.select("index_id"), metadata_df)
    assert_same_rows(
        summary_df.collect(), [(index_id, "ok", 1, 0, 0, None) for index_id in contents]
    )


def test_manifest_counts_are_null_on_bigint_overflow(spark):
    segment = b'{"segment_id": "s", "max_doc": 9223372036854775807, "deleted_docs": 1}'
    content = b'{"segments": [%s, %s]}' % (segment, segment)
    metadata_df = table(
        spark,
        "index_id string, path string, content binary",
        [("a", "meta.json", content)],
    )
    summary_df = summarize_manifests(metadata_df.select("index_id"), metadata_df)
    assert_same_rows(summary_df.collect(), [("a", "ok", 2, None, 2, None)])


@pytest.mark.parametrize(
    "fields",
    [
        (),
        (Field("title"), Field("Title")),
        (Field("seq"),),
        (Field("two words"),),
        (Field("pages", data_type="bigint"),),
    ],
)
def test_rejects_invalid_schemas(fields):
    with pytest.raises(ValueError):
        IndexSchema(fields)
