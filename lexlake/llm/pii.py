"""PII pseudonymization using only built-in Spark functions, so no Python runs on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    contains,
    explode,
    expr,
    flatten,
    isnotnull,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from lexlake.functions.arrays import bind
from lexlake.llm import pii_patterns as patterns
from lexlake.llm.corpus import to_keyed_rows, select_keyed_texts
from lexlake.llm.name_evidence import TITLE_MARKER, find_names
from lexlake.llm.pii_patterns import lookup_by_kind
from lexlake.llm.surrogates import assign_surrogates
from lexlake.plans.joins import lookup
from lexlake.plans.scratch import materialize, scratch_scope
from lexlake.plans.sieve import BloomFilter

SECRET_KEY_SETTING = "spark.lexlake.pii.secret"


def pseudonymize(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Replace PII with surrogates and return ``doc_id, text, spans`` for every row.

    ``spans`` holds the ``kind, start, end`` of each surrogate in the new text, as zero-based, half-open character
    offsets.

    Replaces email and IP addresses, phone, card, account and social security numbers, secrets and personal names.
    An entity maps to the same surrogate in all documents regardless of case or punctuation, and each mention keeps
    its original case and punctuation. Surrogates are unique per entity and never collide with a real value in the
    corpus. A given name keeps its gender if the name is known or a title indicates it; conflicting titles resolve to
    female. Names are learned from the whole corpus (see ``find_names``), so a name with no evidence is not replaced.

    Surrogates are derived from ``key``, which defaults to the ``spark.lexlake.pii.secret`` setting. If neither is set,
    the key is a digest of all detected entities, which can only be computed with access to the corpus. The key never
    appears in a query plan. Surrogates are deterministic for a given key and corpus; in another corpus, some may
    differ because of collisions.

    Texts without PII, including null and empty ones, are returned unchanged and are not shuffled. Duplicate rows are
    preserved.
    """
    return _pseudonymize_rows(docs, key).select("row.doc_id", "text", "spans")


def with_pseudonymized_text(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` replaced as in ``pseudonymize``."""
    return (
        _pseudonymize_rows(docs, key)
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def find_mentions(docs: DataFrame, names: DataFrame | None) -> DataFrame:
    """Return ``key, place, gender, kind, prefix, body, value`` for each document's identifiers, secrets and ``names``.

    ``place`` is the mention's index among the matches of ``build_mention_pattern``. Each mention is split into
    ``prefix`` and ``body``; ``value`` is the body with case and formatting normalized, and identifies the entity.
    """
    matches = patterns.extract_mentions_with_context(
        select_keyed_texts(docs),
        patterns.build_mention_pattern(names is not None),
        "key",
    )
    matches = (
        matches.withColumn("gender", lit(None).cast("string"))
        if names is None
        else _drop_non_name_mentions(matches, names)
    )
    mentions = matches.select("key", "place", "mention", "gender").distinct()
    mentions = mentions.withColumn("kind", patterns.classify_mention(col("mention")))
    prefix = lookup_by_kind(
        col("kind"), lambda kind: regexp_extract("mention", f"^(?:{kind.prefix})", 0)
    )
    return (
        mentions.withColumn("prefix", prefix)
        .withColumn("body", substr("mention", length("prefix") + 1))
        .withColumn(
            "value",
            lower(
                lookup_by_kind(
                    col("kind"), lambda kind: translate("body", kind.separators, "")
                )
            ),
        )
        .drop("mention")
    )


def _drop_non_name_mentions(matches: DataFrame, names: DataFrame) -> DataFrame:
    """Drop capitalized words that are not names. A Bloom filter removes nearly all of them before any shuffle."""
    mention = col("mention")
    before = col("before")
    normalized = matches.withColumn(
        "value",
        when(patterns.is_name_candidate(mention), patterns.normalize_name(mention)),
    )
    previous = when(patterns.ends_in_title(before), TITLE_MARKER)
    previous = previous.when(
        patterns.is_name_connector(before), patterns.normalize_name("previous")
    )
    prefiltered = (
        BloomFilter.of(names, "value")
        .mark(normalized, "may_be_name", "value")
        .filter("value IS NULL OR may_be_name")
    )
    return lookup(
        prefiltered.select(
            "key", "place", "mention", "value", previous.alias("previous")
        ),
        names.withColumn("is_name", lit(True)),
        ["value"],
    ).filter(
        "value IS NULL OR is_name AND (only_after IS NULL OR array_contains(only_after, previous))"
    )


def _pseudonymize_rows(docs: DataFrame, key: str | None) -> DataFrame:
    """Return ``row, text, spans``: each input row as a struct, with its pseudonymized text and surrogate spans."""
    with scratch_scope() as keep:
        names = find_names(docs)
        mentions = materialize(find_mentions(docs, names))
        entities = materialize(
            mentions.groupBy("kind", "value").agg(F.min("gender").alias("gender"))
        )
        key = (
            key
            or docs.sparkSession.conf.get(SECRET_KEY_SETTING, None)
            or _derive_corpus_key(entities)
        )
        edits = keep(
            _collect_edits(
                lookup(
                    mentions,
                    assign_surrogates(entities, key),
                    ["value", "kind"],
                    "inner",
                )
            )
        )

    rows = to_keyed_rows(docs).withColumn("text", col("row.text").cast("string"))
    bloom_filter = BloomFilter.of(edits, "key")
    segments = when(
        isnotnull("edits"),
        _unedited_segments(patterns.build_mention_pattern(names is not None)),
    )
    parts = zip_with(
        "stretches",
        "edits.replacement",
        lambda segment, replacement: concat_ws("", segment, replacement),
    )
    edited = (
        lookup(bloom_filter.passed(rows, "key"), edits, ["key"])
        .withColumn("stretches", explode(array(segments)))
        .select(
            "row",
            coalesce(array_join(parts, ""), "text").alias("text"),
            _replacement_spans().alias("spans"),
        )
    )
    combined = bloom_filter.stopped(rows, "key").unionByName(
        edited, allowMissingColumns=True
    )
    return combined.select("row", "text", coalesce("spans", array()).alias("spans"))


def _unedited_segments(pattern: str) -> Column:
    """Return the segments of ``text`` before, between and after its ``edits``, in time linear in the text length."""
    gaps = split("text", pattern)
    matches = regexp_extract_all("text", lit(pattern), 0)
    pieces = flatten(zip_with(gaps, matches, lambda gap, match: array(gap, match)))
    edit_positions = transform("edits.place", lambda match_index: 2 * match_index + 2)

    def build_segments(pieces: Column) -> Column:
        def build_segment(previous_edit: Column, next_edit: Column) -> Column:
            # Look up by index, because a slice would copy the whole array first.
            indices = sequence(previous_edit, coalesce(next_edit, size(pieces)) - 2)
            return array_join(transform(indices, lambda index: pieces[index]), "")

        return zip_with(array_prepend(edit_positions, 0), edit_positions, build_segment)

    return bind(pieces, build_segments)


def _replacement_spans() -> Column:
    """Return the span of each replacement. End offsets are prefix sums, computed with a Hillis-Steele scan."""
    return expr(
        """zip_with(
            edits,
            aggregate(
                sequence(0, int(log2(size(edits)))),
                transform(edits, (edit, at) -> bigint(length(stretches[at]) + length(edit.replacement))),
                (sums, power) -> transform(sums, (own, at) -> own + coalesce(get(sums, at - shiftleft(1, power)), 0))),
            (edit, end) -> (edit.kind, end - length(edit.replacement) AS start, end AS end))"""
    )


def _derive_corpus_key(entities: DataFrame) -> str:
    digest = sha2(concat_ws("\0", "kind", "value"), 256)
    return str(
        tuple(
            entities.agg(
                *(bit_xor(xxhash64(lit(seed), digest)) for seed in range(4))
            ).first()
        )
    )


def _collect_edits(mentions: DataFrame) -> DataFrame:
    """Return ``key, edits``: each document's mentions as a sorted array of ``place, kind, replacement``."""
    edit = struct(
        "place", "kind", concat("prefix", _apply_original_format()).alias("replacement")
    )
    keyed_edits = mentions.select("key", edit.alias("edit"))
    return keyed_edits.groupBy("key").agg(
        sort_array(collect_list("edit")).alias("edits")
    )


def _apply_original_format() -> Column:
    """Format the surrogate with the separators and capitalization of the original ``body``."""
    body = col("body")
    separators = lookup_by_kind(col("kind"), lambda kind: kind.separators)

    def make_state(output: Column, remaining: Column) -> Column:
        return struct(output.alias("done"), remaining.alias("rest"))

    def match_case(reference: Column, characters: Column) -> Column:
        return when(
            (reference == upper(reference)) & (reference != lower(reference)),
            upper(characters),
        ).otherwise(characters)

    def step(acc: Column, character: Column) -> Column:
        copied = make_state(concat(acc.done, character), acc.rest)
        replacement = match_case(character, left(acc.rest, lit(1)))
        replaced = make_state(concat(acc.done, replacement), substr(acc.rest, lit(2)))
        return when(contains(separators, character), copied).otherwise(replaced)

    initial_state = make_state(lit(""), col("surrogate"))
    with_separators = aggregate(
        split(body, ""),
        initial_state,
        step,
        lambda acc: concat(acc.done, match_case(body, acc.rest)),
    )

    def match_case_per_character(default_case: Column) -> Column:
        body_chars = split(body, "")
        surrogate_chars = split("surrogate", "")
        return zip_with(
            body_chars,
            surrogate_chars,
            lambda reference, character: match_case(
                coalesce(reference, default_case), character
            ),
        )

    # Kinds without separators can be arbitrarily long, so avoid an accumulator that is copied for every character.
    without_separators = array_join(
        bind(match_case(body, lit("a")), match_case_per_character), ""
    )
    return when(separators == "", without_separators).otherwise(with_separators)
