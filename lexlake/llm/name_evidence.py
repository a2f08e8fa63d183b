"""Learn which capitalized words in a corpus are person names, using only joins.

Titles and a short list of given names serve as seeds. Evidence then propagates through runs of capitalized words
(Collins and Singer, EMNLP 1999): to words adjacent to a name, and to runs adjacent to a *cue*, a lowercase word such
as "said" that mostly occurs next to names. Words that are mostly lowercase in the corpus are excluded from propagation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    get,
    isnotnull,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    right,
    transform,
    when,
)

from lexlake.llm.corpus import select_texts
from lexlake.llm.person_names import FUNCTION_WORDS, GIVEN_NAMES
from lexlake.llm.pii_patterns import (
    CAPITALIZED_WORD_PATTERN,
    CAPITALIZED_RUN_PATTERN,
    extract_mentions_with_context,
    normalize_name,
    gender_from_title,
)
from lexlake.plans.joins import flag_matches, lookup, prefilter
from lexlake.plans.scratch import materialize, scratch_scope
from lexlake.plans.sizing import isin_expr

# Placeholder for any title in the ``previous`` column.
TITLE_MARKER = "."

# An occurrence next to a name has weight 1. A name needs one unit of weight per _PLACES_PER_WEIGHT occurrences in runs.
_SEED_WEIGHT = 8
_CUE_WEIGHT = 2
_PLACES_PER_WEIGHT = 3
_PROPAGATION_ROUNDS = 3
# A cue must occur next to at least this many distinct names, and next to a name in this fraction of its occurrences.
_MIN_CUE_NAMES, _CUE_PURITY = 4, 0.7
# Excludes words inside email addresses and URLs, where names are also written in lowercase.
_STANDALONE_WORD_PATTERN = r"(?<!\S)[\p{L}\p{M}]++(?!\S\S)"
_LOWERCASE_GIVEN_NAMES = [name.lower() for name in GIVEN_NAMES]


def find_names(docs: DataFrame) -> DataFrame | None:
    """Return ``value, gender, only_after`` for each lowercased name, or None if the corpus contains no seeds.

    A word is classified as a name if enough of its occurrences in capitalized runs provide evidence. It then matches
    wherever it is capitalized, and ``only_after`` is null. Any other word that directly follows a seed, as in
    "Mr. Brown", is a name only in that context, and ``only_after`` lists those seeds. ``gender`` is set for given
    names when it can be inferred from a title.
    """
    with scratch_scope() as keep:
        contexts = materialize(_count_word_contexts(docs))
        if contexts.filter(
            (col("previous") == TITLE_MARKER)
            | isin_expr("previous", _LOWERCASE_GIVEN_NAMES)
        ).isEmpty():
            return None
        common_words = materialize(_find_common_words(docs, contexts))
        seed_names = sorted(
            set(_LOWERCASE_GIVEN_NAMES)
            - {
                row.value
                for row in common_words.filter(
                    isin_expr("value", _LOWERCASE_GIVEN_NAMES)
                ).collect()
            }
        )
        follows_seed = isin_expr("previous", [TITLE_MARKER, *seed_names])
        is_given_name = isin_expr("value", seed_names) & isnotnull("next")
        candidates = flag_matches(
            contexts, common_words, ["value"], "is_ordinary"
        ).filter("NOT is_ordinary")
        candidates = materialize(
            candidates.withColumns(
                {"is_announced": follows_seed, "is_given": is_given_name}
            )
        )

        names = _select_names_by_evidence(candidates, "0")
        for _ in range(_PROPAGATION_ROUNDS):
            previous_names, names = names, _propagate_names(candidates, names)
            if names.count() == previous_names.count():
                break

        preceding_seeds = collect_set(when(follows_seed, col("previous"))).alias(
            "seeds"
        )
        words = contexts.groupBy("value").agg(
            F.min("gender").alias("gender"), preceding_seeds
        )
        words = flag_matches(words, names, ["value"], "is_name").filter(
            "is_name OR size(seeds) > 0"
        )
        return keep(
            words.selectExpr(
                "value", "gender", "if(is_name, NULL, seeds) AS only_after"
            )
        )


def _count_word_contexts(docs: DataFrame) -> DataFrame:
    """Count the words of capitalized runs by context, as ``value, previous, next, is_opener, gender, cues, count``.

    ``is_opener`` marks words that may be capitalized only because they start a sentence. Function words are excluded.
    """
    cues = array(
        regexp_extract(right("before", lit(32)), r"(?<!\p{L})\p{Ll}+ \z", 0),
        regexp_extract(left("after", lit(32)), r"\A \p{Ll}+(?!\p{L})", 0),
    )
    is_mid_sentence = right("before", lit(2)).rlike(r"[\p{Ll},] ")
    grouped_runs = extract_mentions_with_context(
        select_texts(docs), CAPITALIZED_RUN_PATTERN
    ).groupBy("mention", cues.alias("cues"), is_mid_sentence.alias("is_inside"))
    normalized_words = transform(
        regexp_extract_all("mention", lit(CAPITALIZED_WORD_PATTERN), 0),
        lambda word: normalize_name(word),
    )
    content_words = transform(
        normalized_words, lambda word: when(~word.isin(FUNCTION_WORDS), word)
    )
    return (
        grouped_runs.count()
        .select(
            "*",
            gender_from_title(col("mention")).alias("title"),
            explode(array(content_words)).alias("words"),
        )
        .selectExpr("*", "posexplode(words) AS (place, value)")
        .selectExpr(
            "value",
            f"if(place = 0 AND title IS NOT NULL, '{TITLE_MARKER}', nullif(get(words, place - 1), value)) AS previous",
            "nullif(get(words, place + 1), value) AS next",
            "place = 0 AND NOT is_inside AND title IS NULL AND NOT mention RLIKE '^[^ ]+-' AS is_opener",
            "if(place = 0 AND get(words, 1) IS NOT NULL, nullif(title, ''), NULL) AS gender",
            "if(size(words) <= 3, array_remove(cues, ''), array()) AS cues",
            "count",
        )
        .dropna(subset="value")
    )


def _find_common_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Return the ``value`` of each of ``words`` that is mostly lowercase in the corpus. May include other such words."""
    corpus_words = select_texts(docs).select(
        explode(regexp_extract_all("text", lit(_STANDALONE_WORD_PATTERN), 0)).alias(
            "word"
        )
    )
    candidates = prefilter(
        corpus_words.withColumn("value", lower("word")), words, ["value"]
    )
    return (
        candidates.groupBy("value")
        .agg(expr("avg(int(word = value)) AS share"))
        .filter("share > 0.5")
        .select("value")
    )


def _propagate_names(contexts: DataFrame, names: DataFrame) -> DataFrame:
    for column in ("previous", "next", "value"):
        contexts = flag_matches(
            contexts, names.toDF(column), [column], f"{column}_is_name"
        )
    is_cue_sql = f"count_if(value_is_name) >= {_MIN_CUE_NAMES} AND sum(n * int(value_is_name)) >= {_CUE_PURITY} * sum(n)"
    cues = (
        contexts.filter("NOT is_opener")
        .withColumn("cue", explode("cues"))
        .groupBy("cue", "value", "value_is_name")
        .agg(F.sum("count").alias("n"))
        .groupBy("cue")
        .agg(expr(f"{is_cue_sql} AS is_cue"))
        .filter("is_cue")
    )
    for cue_index in (0, 1):
        contexts = contexts.withColumn("cue", get("cues", cue_index))
        contexts = lookup(
            contexts, cues.withColumnRenamed("is_cue", f"cue_{cue_index}"), ["cue"]
        )
    return _select_names_by_evidence(
        contexts,
        f"if(cue_0 OR cue_1, {_CUE_WEIGHT}, int(previous_is_name OR next_is_name))",
    )


def _select_names_by_evidence(contexts: DataFrame, evidence_sql: str) -> DataFrame:
    """Select known given names and words with enough seed or other evidence. Sentence openers are not scored."""
    weight_sql = f"if(is_announced, {_SEED_WEIGHT}, {evidence_sql})"
    score_sql = f"sum(count * ({_PLACES_PER_WEIGHT} * {weight_sql} - 1)) FILTER (WHERE NOT is_opener)"
    classified = contexts.groupBy("value").agg(
        expr(f"any(is_given) OR {score_sql} >= 0 AS is_name")
    )
    return materialize(classified.filter("is_name").select("value"))
