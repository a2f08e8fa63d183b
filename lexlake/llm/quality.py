"""Rule-based quality filtering: metrics are computed once, and policies are bitmasks over the stored rule failures."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq
from string import ascii_letters, ascii_uppercase, digits, punctuation
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from lexlake.llm.corpus import KEY_TYPE, select_keyed_texts, exclude_documents
from lexlake.plans.scratch import materialize, write_table
from lexlake.plans.tasks import stream_rows

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"

# Maps each rule name to its failure condition, a SQL predicate over the text metrics.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "100 * dup_line_bytes > 30 * n_bytes",
    "stuttering": "100 * n_echo_words > 40 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_capitals > 60 * n_letters AND 2 * n_letters > word_chars",
    "few_letters": "100 * n_marks > 60 * word_chars",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "n_letters > 20 * n_words",
    "exclamations": "100 * n_exclamations > 50 * n_words",
    "broken_encoding": "100 * n_replacements > word_chars",
    "short_text": "n_words < 50",
    "many_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}


@dataclass(frozen=True)
class QualityPolicy:
    """The rules a document must pass. Publish changes under a new version to keep results traceable."""

    version: str
    rules: tuple[str, ...]

    def extended(self, version: str, *rules: str) -> QualityPolicy:
        return QualityPolicy(version, (*self.rules, *rules))


BASE = QualityPolicy("base-1", ("too_few_words", "repeated_passages"))
STANDARD = BASE.extended(
    "standard-1",
    "repeated_lines",
    "stuttering",
    "symbols",
    "shouting",
    "few_letters",
    "short_words",
    "long_words",
    "exclamations",
    "broken_encoding",
)
STRICT = STANDARD.extended("strict-1", "short_text", "many_repeated_lines")


class TextMetrics(NamedTuple):
    """Counts for a single text. Words are split on ASCII whitespace, and blank lines are ignored."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int
    n_dup_lines: int  # lines that duplicate an earlier line
    n_repeat_words: int  # words covered by n-grams that occur more than once
    n_bytes: int
    n_lines: int
    dup_line_bytes: int
    n_echo_words: int  # words identical to the previous word
    n_letters: int  # ASCII letters
    n_capitals: int  # ASCII uppercase letters
    n_marks: int  # ASCII digits and punctuation
    n_exclamations: int
    n_replacements: int  # U+FFFD, which decoders substitute for invalid bytes


@dataclass(frozen=True)
class QualityReport:
    """One row per input row: ``doc_id, key``, the ``TextMetrics``, and a ``failures`` bitmask of the failed rules.

    Rule names are stored in the column metadata, so a report remains readable after the rules change.
    """

    rows: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str | None = None, rules: dict[str, str] = RULES
    ) -> QualityReport:
        """Evaluate all rules in one pass without a shuffle, and write the result to a new ``folder`` or to scratch.

        Null and empty texts have all-zero metrics and therefore fail ``too_few_words``. Duplicate rows are preserved.
        """
        if not 0 < len(rules) < 64:
            raise ValueError("a ledger holds between 1 and 63 rules")
        schema = ", ".join(
            [f"key {KEY_TYPE}", *(f"{name} bigint" for name in TextMetrics._fields)]
        )
        metrics = stream_rows(
            select_keyed_texts(docs, "binary"),
            lambda rows: ((key, *compute_text_metrics(text)) for key, text in rows),
            schema,
        )
        bitmask_sql = " | ".join(
            f"if({condition}, {1 << bit}L, 0L)"
            for bit, condition in enumerate(rules.values())
        )
        rows = metrics.select(
            "key.doc_id",
            "*",
            expr(bitmask_sql).alias("failures", metadata={"rules": list(rules)}),
        )
        return cls(write_table(rows, folder) if folder else materialize(rows))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> QualityReport:
        return cls(spark.read.parquet(folder))

    def mask(self, rules: Sequence[str]) -> int:
        stored_rules = self.rows.schema["failures"].metadata["rules"]
        if unknown_rules := set(rules).difference(stored_rules):
            raise ValueError(f"the ledger has no bits for {sorted(unknown_rules)}")
        return sum(1 << stored_rules.index(rule) for rule in set(rules))

    def passes(self, policy: QualityPolicy) -> Column:
        """Return a predicate that is true for report rows that pass every rule in the policy."""
        return col("failures").bitwiseAND(self.mask(policy.rules)) == 0

    def ablations(self, *policies: QualityPolicy) -> DataFrame:
        """Compute the impact of each rule in each policy from the row counts per distinct failure bitmask.

        Returns ``policy, rule, n_failed, n_only_reason, n_kept, n_kept_without``: the number of rows that fail the
        rule, that fail only that rule, and that the policy keeps with and without it.
        """
        cases = [
            struct(
                lit(policy.version).alias("policy"),
                lit(rule).alias("rule"),
                lit(self.mask([rule])).cast("bigint").alias("bit"),
                col("failures").bitwiseAND(self.mask(policy.rules)).alias("failed"),
            )
            for policy in policies
            for rule in policy.rules
        ]
        count_conditions = {
            "n_failed": "failed & bit != 0",
            "n_only_reason": "failed = bit",
            "n_kept": "failed = 0",
            "n_kept_without": "failed & ~bit = 0",
        }
        bitmask_counts = (
            self.rows.groupBy("failures").count().select("count", inline(array(*cases)))
        )
        return bitmask_counts.groupBy("policy", "rule").agg(
            *(
                expr(f"sum(if({condition}, count, 0))").alias(name)
                for name, condition in count_conditions.items()
            )
        )


def drop_low_quality(docs: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Return the rows of ``docs`` that pass the policy. Duplicate rows pass or fail together."""
    report = QualityReport.build(docs)
    return exclude_documents(
        docs, report.rows.filter(~report.passes(policy)).select("key").distinct()
    )


def compute_text_metrics(text: bytes) -> TextMetrics:
    words = text.split()
    line_counts = Counter(line for line in text.split(b"\n") if line.strip())

    def count_chars(characters: str) -> int:
        return len(text) - len(text.translate(None, characters.encode()))

    return TextMetrics(
        n_words=len(words),
        word_chars=len(text.decode(errors="replace")) - count_chars(" \t\n\v\f\r"),
        n_symbols=count_chars(SYMBOLS),
        n_dup_lines=line_counts.total() - len(line_counts),
        n_repeat_words=_count_words_in_repeated_windows(words),
        n_bytes=len(text),
        n_lines=line_counts.total(),
        dup_line_bytes=sum(
            len(line) * (count - 1) for line, count in line_counts.items()
        ),
        n_echo_words=sum(map(eq, words, words[1:])),
        n_letters=count_chars(ascii_letters),
        n_capitals=count_chars(ascii_uppercase),
        n_marks=count_chars(digits + punctuation),
        n_exclamations=text.count(b"!"),
        n_replacements=text.count("�".encode()),
    )


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    windows = list(zip(*(words[offset:] for offset in range(WINDOW_WORDS))))
    window_counts = Counter(windows)
    if len(window_counts) == len(windows):
        return 0
    covered = end = 0
    for start, window in enumerate(windows):
        if window_counts[window] > 1:
            covered += start + WINDOW_WORDS - max(start, end)
            end = start + WINDOW_WORDS
    return covered
