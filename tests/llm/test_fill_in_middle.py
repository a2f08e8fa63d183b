"""Tests for the fill-in-the-middle transform against a string-slicing reference, and for its inverse."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from lexlake.llm.fill_in_middle import InfillingConfig, apply_fim_transform, restore
from tests.llm.support import EDGE_CASE_TEXTS, corpus, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    table,
)


def reference_fill_in_middle(doc_id, text, infilling):
    text, (p, m, s) = text or "", infilling.sentinels
    units = (
        re.findall(r"[^\n]*\n|[^\n]+", text) if infilling.unit == "line" else list(text)
    )
    digest = hashlib.sha256(
        f"{infilling.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or p in text
        or m in text
        or s in text
        or hash_values[2] % 100 >= infilling.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    if hash_values[3] % 100 < infilling.spm_percent:
        return (
            doc_id,
            len(units),
            "spm",
            len(prefix),
            len(middle),
            s + suffix + p + prefix + m + middle,
        )
    return (
        doc_id,
        len(units),
        "psm",
        len(prefix),
        len(middle),
        p + prefix + s + suffix + m + middle,
    )


def make_edge_case_rows():
    rng = random.Random(1)
    fragments = [
        "\n",
        "\n",
        "\r\n",
        "<",
        ">",
        "P",
        "<M",
        "S>",
        "é",
        "🐋",
        "\x00",
        "word ",
        "\u2028",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(600)
    ]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, "a <S> b\nc", "море и кит\n" * 300_000],
            start=-5,
        )
    )
    return [
        *rows,
        rows[20],
        (None, "no\nid\n"),
        (2**63 - 1, "the\nlast\nid"),
        (3, "another\ntext"),
    ]


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(),
        InfillingConfig(
            seed=1,
            percent=60,
            spm_percent=20,
            unit="character",
            sentinels=("«pre»", "<|m|>", "§"),
        ),
    ],
    ids=["lines", "characters"],
)
def test_transform_matches_reference_and_round_trips(spark, infilling):
    rows = make_edge_case_rows()
    outputs_df = apply_fim_transform(
        with_conflicting_columns(corpus(spark, rows)).selectExpr(
            "*", "1 draws", "2 form"
        ),
        infilling,
    )
    assert_same_rows(
        outputs_df.collect(),
        [reference_fill_in_middle(*row, infilling) for row in rows],
    )
    assert {form for (form,) in collect_sorted_rows(outputs_df, "form")} == {
        "plain",
        "psm",
        "spm",
    }
    restored_df = restore(outputs_df, infilling)
    assert_same_rows(
        restored_df.collect(), [(doc_id, text or "") for doc_id, text in rows]
    )
    assert "Exchange" not in get_executed_plan(restored_df)


def test_restore_returns_null_only_for_malformed_outputs(spark):
    # All but the first and last output are intentionally malformed.
    outputs = [
        ("psm", "<P>a<S>c<M>b"),
        ("psm", "<S>c<P>a<M>b"),
        ("spm", "<S>c<P>a"),
        ("psm", "x<P>a<S>c<M>b"),
    ]
    outputs += [
        ("psm", ""),
        ("plain", None),
        ("other", "abc"),
        (None, "abc"),
        ("spm", "<S>c<P>a<M>b"),
    ]
    outputs_df = table(
        spark,
        "doc_id bigint, form string, output string",
        [(i, *row) for i, row in enumerate(outputs)],
    )
    assert [text for _, text in collect_sorted_rows(restore(outputs_df))] == [
        "abc",
        *[None] * 7,
        "abc",
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no bytes"]
)
def test_round_trip_handles_empty_input(spark, rows):
    assert collect_sorted_rows(restore(apply_fim_transform(corpus(spark, rows)))) == [
        (doc_id, "") for doc_id, _ in rows
    ]


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("", "a", "b"), ("##", "a", "b"), ("<a", "a>", "b")]
)
def test_rejects_overlapping_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(sentinels=sentinels)
