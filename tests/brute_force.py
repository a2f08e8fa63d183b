"""Brute-force Python reference implementations for validating Spark jobs whose logic cannot be expressed in SQL."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import cache

import pyarrow.parquet as pq
import regex

FIELDS = ("title", "body")


def tokens(text: str | None) -> list[str]:
    return [word.lower() for word in regex.findall(r"[\p{L}\p{N}]+", text or "")]


def read_rows(data_dir: str, table: str, key: str) -> list[dict]:
    """Read a table's rows, deduplicated and sorted by ``key``."""
    rows_by_key = {
        row[key]: row
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }
    return [rows_by_key[value] for value in sorted(rows_by_key)]


def read_current_indexes(data_dir: str) -> dict[str, dict[int, dict]]:
    """Replay the change feed and return the current documents, keyed by index ID and document ID."""
    indexes = defaultdict(dict)
    for change in read_rows(data_dir, "doc_feed", "seq"):
        if change["index_id"] is None or change["doc_id"] is None:
            continue
        indexes[change["index_id"]].pop(change["doc_id"], None)
        if change["op"] == "add":
            term_counts = {field: Counter(tokens(change[field])) for field in FIELDS}
            indexes[change["index_id"]][change["doc_id"]] = {
                **change,
                "counts": term_counts,
            }
    return {index_id: documents for index_id, documents in indexes.items() if documents}


def build_analyzer(data_dir: str) -> Callable[[str | None, str | None], list[str]]:
    """Build an analyzer from the settings tables that maps an index ID and text to stems, excluding stop words."""
    settings = {
        row["index_id"]: row
        for row in read_rows(data_dir, "index_languages", "index_id")
    }
    rules = pq.read_table(f"{data_dir}/stem_rules.parquet").to_pylist()

    @cache
    def stem(language: str | None, word: str) -> str:
        for step in sorted({rule["step"] for rule in rules}):
            candidates = [
                (len(word) - len(rule["suffix"]), rule["replacement"])
                for rule in rules
                if (rule["language"], rule["step"]) == (language, step)
                and word[rule["min_stem"] :].endswith(rule["suffix"])
            ]
            stem_length, replacement = min(candidates, default=(len(word), ""))
            word = word[:stem_length] + replacement
        return word

    def analyze(index_id: str | None, text: str | None) -> list[str]:
        index_settings = settings.get(index_id, {})
        return [
            stem(index_settings.get("language"), word)
            for word in tokens(text)
            if word not in (index_settings.get("stop_words") or [])
        ]

    return analyze


def scores(documents: dict[int, dict], query_text: str | None) -> dict[int, float]:
    """Compute the BM25 score of each matching document in a single index."""
    doc_scores = Counter()
    for field in FIELDS:
        counts_by_doc = {
            doc_id: document["counts"][field] for doc_id, document in documents.items()
        }
        n_tokens = sum(counts.total() for counts in counts_by_doc.values())
        for term in set(tokens(query_text)):
            matching_docs = {
                doc_id: counts
                for doc_id, counts in counts_by_doc.items()
                if term in counts
            }
            idf = math.log(
                1
                + (len(counts_by_doc) - len(matching_docs) + 0.5)
                / (len(matching_docs) + 0.5)
            )
            for doc_id, counts in matching_docs.items():
                relative_length = counts.total() * len(counts_by_doc) / n_tokens
                doc_scores[doc_id] += (
                    idf
                    * 2.2
                    * counts[term]
                    / (counts[term] + 1.2 * (0.25 + 0.75 * relative_length))
                )
    return dict(doc_scores)


def matches_expression(expression: str | None, document: dict) -> bool:
    """Evaluate an expression by recursive descent. Raises ``SyntaxError`` if it is malformed."""
    if not expression or expression.count('"') % 2:
        raise SyntaxError(expression)
    remaining_tokens = [
        *regex.findall(r'(?:title:|body:)?"[^"]*"|[()]|[^ "()]+', expression),
        None,
    ]

    def parse_or() -> bool:
        values = [parse_and()]
        while remaining_tokens[0] not in (")", None):
            if remaining_tokens[0] == "OR":
                remaining_tokens.pop(0)
            values.append(parse_and())
        return any(values)

    def parse_and() -> bool:
        values = [parse_operand()]
        while remaining_tokens[0] == "AND":
            remaining_tokens.pop(0)
            values.append(parse_operand())
        return all(values)

    def parse_operand() -> bool:
        token = remaining_tokens.pop(0)
        if token in (None, ")", "AND", "OR", "title:", "body:"):
            raise SyntaxError(expression)
        if token == "NOT":
            return not parse_operand()
        if token == "(":
            value = parse_or()
            if remaining_tokens.pop(0) != ")":
                raise SyntaxError(expression)
            return value
        field, _, text = token.partition(":")
        fields, terms = (
            ([field], tokens(text))
            if field in FIELDS and text
            else (FIELDS, tokens(token))
        )
        return bool(terms) and any(
            f" {' '.join(terms)} " in f" {' '.join(tokens(document[f]))} "
            for f in fields
        )

    value = parse_or()
    if remaining_tokens != [None]:
        raise SyntaxError(expression)
    return value


def parse_attributes(text: str | None) -> tuple:
    """Parse a document's JSON attributes into ``(status, tier, pages, tags)``."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    if text is None:
        return "absent", None, None, None
    try:
        attributes = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        attributes = None
    if not isinstance(attributes, dict):
        return "malformed", None, None, None
    tier, pages, tags = (attributes.get(name) for name in ("tier", "pages", "tags"))
    has_valid_types = (
        (tier is None or isinstance(tier, str))
        and (pages is None or (type(pages) is int and -(2**63) <= pages < 2**63))
        and (
            tags is None
            or (isinstance(tags, list) and all(isinstance(tag, str) for tag in tags))
        )
    )
    return (
        ("ok", tier, pages, tags)
        if has_valid_types
        else ("wrong_type", None, None, None)
    )


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        previous, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    previous[column] + (left_char != right_char),
                    previous[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]
