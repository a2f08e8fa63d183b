"""Tests for search operators on synthetic corpora, checked against brute-force implementations."""

from __future__ import annotations

import random
from contextlib import suppress
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lexlake import TITLE_AND_BODY, CorpusIndex, match_any
from lexlake.functions.stemming import stem_text
from lexlake.jobs import behaviour, ranking
from lexlake.operators.stemming import index_languages, stem_columns
from lexlake.plans import joins
from lexlake.plans.scratch import materialize, run_concurrently
from lexlake.search import scoring
from lexlake.search.estimates import approx_hit_counts, approx_vocabulary_size
from lexlake.search.matching import (
    expression_search,
    find_malformed_expressions,
    phrase_search,
)
from lexlake.search.related import more_like_this
from lexlake.search.terms import join_by_edit_distance, wildcard_search
from tests import brute_force
from tests.support import (
    assert_same_rows,
    documents,
    queries,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
    table,
)


@pytest.fixture(scope="module")
def zipf(spark):
    """Return an index with Zipf-distributed terms and queries that mix common and rare terms."""
    rng = random.Random(1)
    words = [f"w{rank}" for rank in range(1, 400)]

    def generate_text(length):
        return " ".join(
            rng.choices(words, [1 / rank**1.2 for rank in range(1, 400)], k=length)
        )

    texts = [
        (generate_text(rng.randint(0, 1)), generate_text(rng.randint(0, 25)))
        for _ in range(3000)
    ]
    corpus_df = documents(
        spark, [("a", doc_id, *fields) for doc_id, fields in enumerate(texts)]
    )
    queries_df = queries(
        spark, "a", [generate_text(rng.randint(1, 4)) for _ in range(300)]
    )
    return CorpusIndex(materialize(corpus_df)), queries_df


@pytest.mark.parametrize(
    ("slack", "deferred"), [(1.0, ["the"]), (1.5, ["of", "the"]), (9.0, ["of", "the"])]
)
def test_long_posting_list_is_deferred_only_if_it_cannot_reach_top_k(
    spark, slack, deferred
):
    term_stats = [
        ("the", 90_000, 1.0, 0.5),
        ("of", 5000, 2.0, 1.0),
        ("sea", 20, 6.0, 3.0),
        ("ahab", 2, 9.0, None),
    ]
    clauses_df = table(
        spark, "term string, df bigint, ceiling double, floor double", term_stats
    )
    planned_df = scoring.defer_long_lists(
        clauses_df.selectExpr("*", "1 query_id", "'a' index_id", "'body' field"), slack
    )
    assert collect_sorted_rows(planned_df.filter("deferred"), "term") == [
        (term,) for term in deferred
    ]


def test_versioned_boosted_and_tuned_scores_include_deferred_postings(
    large, sample_dir, monkeypatch
):
    monkeypatch.setattr(scoring, "LOOKUP_COST", 0)
    original_defer = scoring.defer_long_lists
    deferred_counts = []

    def spy_defer_long_lists(clauses, slack):
        planned_df = materialize(original_defer(clauses, slack))
        deferred_counts.append(planned_df.filter("deferred").count())
        return planned_df

    monkeypatch.setattr(scoring, "defer_long_lists", spy_defer_long_lists)
    jobs = ranking.snapshot_search, ranking.more_like_this, behaviour.score_tuning
    results = run_concurrently(
        large, *(lambda job=job: job(large, sample_dir).collect() for job in jobs)
    )
    assert len(deferred_counts) == len(jobs) and all(deferred_counts)
    for job, rows in zip(jobs, results):
        assert_same_rows(rows, run_sql(get_reference_sql(job), sample_dir)[1])


def test_more_like_this_breaks_ties_between_duplicates_by_doc_id(spark):
    texts = (
        ["same old text"] * 400
        + [f"old u{i % 40} v{i % 70}" for i in range(800)]
        + ["x"] * 99
    )
    corpus_df = documents(
        spark, [("a", doc_id, None, text) for doc_id, text in enumerate(texts)]
    )
    related = more_like_this(CorpusIndex(corpus_df), corpus_df, k=3).collect()
    assert sorted(row.related_doc_id for row in related if row.doc_id == 1) == [0, 2, 3]


def test_random_expressions_match_recursive_evaluator(large):
    rng = random.Random(1)
    atoms = [
        "a",
        "b",
        "c",
        '"a b"',
        "a-b",
        "title:a",
        'body:"b c"',
        "...",
        '""',
        "and",
        "title:AND",
    ]
    tokens = [*atoms, *["AND", "OR", "NOT", "(", ")"] * 2, '"', "title:"]

    def generate_valid_expression(depth):
        if depth == 0:
            return rng.choice(atoms)
        left = generate_valid_expression(depth - 1)
        right = generate_valid_expression(rng.randrange(depth))
        return rng.choice(
            [
                f"{left} AND {right}",
                f"{left} OR {right}",
                f"{left} {right}",
                f"NOT {left}",
                f"({left})",
            ]
        )

    expressions = [
        None,
        "",
        "  ",
        "()",
        ")a(",
        *(generate_valid_expression(rng.randint(1, 5)) for _ in range(250)),
    ]
    expressions += [
        " ".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(250)
    ]
    texts = list(
        product([None, "a", "b c"], ["", "a", "b", "c and", "a b", "b a", "a b c"])
    )
    expected, valid_ids = [], set()
    for query_id, expression in enumerate(expressions):
        with suppress(SyntaxError):
            matches = [
                brute_force.matches_expression(
                    expression, dict(zip(brute_force.FIELDS, text))
                )
                for text in texts
            ]
            expected += [
                (query_id, doc_id)
                for doc_id, is_match in enumerate(matches)
                if is_match
            ]
            valid_ids.add(query_id)

    queries_df = queries(large, "a", expressions)
    index = CorpusIndex(
        documents(large, [("a", doc_id, *text) for doc_id, text in enumerate(texts)])
    )
    assert (
        collect_sorted_rows(expression_search(index, queries_df), "query_id", "doc_id")
        == expected
    )
    malformed_ids = {
        row.query_id
        for row in find_malformed_expressions(queries_df, TITLE_AND_BODY).collect()
    }
    assert malformed_ids == set(range(len(expressions))) - valid_ids


def test_edit_distance_join_finds_all_pairs_for_short_long_and_non_bmp_words(large):
    rng = random.Random(1)

    def add_typos(word):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos] + rng.choice(["", *"abé𝒳"]) + word[pos + rng.randint(0, 1) :]
            )
        return word or "a"

    base_words = [
        "".join(rng.choices("abé𝒳", k=length))
        for length in (1, 2, 3, 5, 18, 19, 20, 21, 22, 45)
    ]
    words, terms = (
        sorted({add_typos(base_word) for base_word in base_words * 15})
        for _ in range(2)
    )
    matches_df = join_by_edit_distance(
        table(large, "index_id string, word string", [("a", word) for word in words]),
        table(
            large,
            "index_id string, term string",
            [("a", term) for term in terms] + [("b", w) for w in words],
        ),
        lit(2),
    )
    candidate_pairs = [
        (word, term)
        for word in words
        for term in terms
        if abs(len(word) - len(term)) <= 2
    ]
    distances = [(*pair, brute_force.edit_distance(*pair)) for pair in candidate_pairs]
    assert collect_sorted_rows(matches_df, "word", "term", "distance") == [
        row for row in distances if row[2] <= 2
    ]


def test_edit_distance_join_splits_skewed_empty_variant_and_keeps_all_pairs(
    large, monkeypatch
):
    monkeypatch.setattr(joins, "PAIRS_PER_SPLIT", 1000)
    original_heavy_keys = joins._heavy_keys
    max_splits = []

    def spy_heavy_keys(*args):
        skewed_keys_df = materialize(original_heavy_keys(*args))
        max_splits.append(skewed_keys_df.agg(F.max("_splits")).first()[0])
        return skewed_keys_df

    monkeypatch.setattr(joins, "_heavy_keys", spy_heavy_keys)
    short_word_rows = [
        ("a", first + second) for first, second in product("abcdefghijkl", repeat=2)
    ]
    words_df, terms_df = (
        table(large, f"index_id string, {name} string", short_word_rows)
        for name in ("word", "term")
    )
    assert (
        join_by_edit_distance(words_df, terms_df, lit(2)).count()
        == len(short_word_rows) ** 2
    )
    assert max_splits[0] > 8


def test_phrase_and_wildcard_search_scale_to_repetitive_text(spark):
    index = CorpusIndex(documents(spark, [("a", 1, "a" * 3000, "sea " * 50_000)]))
    assert collect_sorted_rows(
        phrase_search(index, queries(spark, "a", ["sea sea sea"])), "n_starts"
    ) == [(49_998,)]
    patterns_df = queries(spark, "a", ["*aaaa" * 12 + "*b", "*aaaa" * 12 + "*"])
    assert collect_sorted_rows(wildcard_search(index, patterns_df), "query_id") == [
        (1,)
    ]


def test_sketch_estimates_are_within_tolerance_at_high_cardinality(spark):
    corpus_df = spark.range(60_000).selectExpr(
        "'a' AS index_id",
        "id AS doc_id",
        "concat('third', id % 3) AS title",
        "concat('half', id % 2, ' u', id) AS body",
    )
    hit_counts_df = approx_hit_counts(
        CorpusIndex(corpus_df), queries(spark, "a", ["third0 half0", "u7", "absent"])
    )
    assert dict(hit_counts_df.collect()) == {
        0: pytest.approx(40_000, rel=0.07),
        1: 1,
        2: 0,
    }
    sizes = dict(
        collect_sorted_rows(
            approx_vocabulary_size(corpus_df, TITLE_AND_BODY), "field", "approx_terms"
        )
    )
    assert sizes == {
        "title": 3,
        "body": pytest.approx(60_002, rel=0.03),
        "all": pytest.approx(60_005, rel=0.03),
    }


# Each comma-separated group lists inflected forms of one word.
INFLECTIONS = {
    "en": """
        family families, apply applies applied applying, try tries tried trying, use uses used using, car cars,
        care cares cared caring, speed speeds speeding, status statuses, box boxes, class classes, city cities,
        hope hopes hoped hoping, hop hops hopped hopping, agree agrees agreed agreeing, play plays played playing,
        house houses housed, movie movies, church churches, add adds added adding, fall falls falling, go goes going,
        travel travels travelled traveling, need needs needed, succeed succeeds succeeded, index indexes indexed,
        write writes writing, stop stops stopped, open opens opened opening, sing sings singing, hero heroes,
        see sees seeing, value values valued, visit visits visited, create creates created creating, bus buses,
        gas gases, menu menus, base bases, virus viruses""",
    "de": """
        Haus Hauses Häuser Häusern, Lehrer Lehrers Lehrern, Kind Kindes Kinder Kindern, Frau Frauen, Tag Tage Tages,
        Regel Regeln, Auto Autos, Lehrerin Lehrerinnen, Ergebnis Ergebnisse Ergebnissen, Fuß Füße Füßen,
        Zeitung Zeitungen, klein kleine kleinem kleineren kleinsten, machen mache machst macht machte machten,
        arbeiten arbeitet arbeitete arbeitetest, Stadt Städte, Buch Bücher, reisen reist reiste, Fluss Flüsse""",
    "es": """
        mujer mujeres, gato gata gatos gatas, canción canciones, luz luces, dulce dulces, ciudad ciudades, mes meses,
        país países, inglés inglesa ingleses, joven jóvenes, árbol árboles, profesor profesora profesores, ley leyes,
        hablar hablo hablas hablamos hablan hablaba hablaron hablado hablando, vivir vive vivimos vivido viviendo,
        comer come comen comía comían comieron comido, estudiar estudia estudiando, preparar prepara preparado""",
    "fr": """
        cheval chevaux, journal journaux, travail travaux, bateau bateaux, maison maisons, jeu jeux, élève élèves,
        grand grande grands grandes, heureux heureuse heureuses, actif active actifs, bon bonne bonnes, gros grosse,
        premier première premiers, national nationale nationaux, français française, enfant enfants,
        parler parle parles parlons parlez parlent parlait parlaient parlé parlée parlant parlera,
        finir finis fini finie finissent finissons""",
}


def test_inflections_share_a_stem_unique_to_their_word(spark):
    groups = [
        (language, group)
        for language, inflections in INFLECTIONS.items()
        for group in inflections.split(",")
    ]
    inflections = table(spark, "language string, forms string", groups)
    stemmed_df = inflections.select("*", stem_text("forms", col("language")))
    stems = {
        (language, forms): set(text.split())
        for language, forms, text in stemmed_df.collect()
    }
    assert {
        group: group_stems
        for group, group_stems in stems.items()
        if len(group_stems) != 1
    } == {}
    assert len(
        {(language, *group_stems) for (language, _), group_stems in stems.items()}
    ) == len(groups)


def test_stemming_matches_inflected_forms_using_index_language(spark):
    texts = {
        "en": [
            "The whales of the sea are running",
            "A study of fishing",
            "на старых кораблях",
            "των θαλασσών",
        ],
        "de": ["Die Häuser und der Garten", "mit den kleinen Kindern"],
        "fr": ["Les élèves dans la cour", "pour les grandes maisons"],
        "es": ["Los gatos y el perro", "las canciones del pueblo"],
    }
    expected_hits = {
        ("en", "whale runs"): [0],
        ("en", "studies"): [1],
        ("en", "fished"): [1],
        ("en", "корабль"): [2],
        ("en", "θάλασσα"): [3],
        ("en", "the of"): [],
        ("de", "Gärten"): [0],
        ("de", "Kind"): [1],
        ("fr", "élève"): [0],
        ("fr", "E\u0301LE\u0300VE"): [0],
        ("fr", "grand"): [1],
        ("es", "gata"): [0],
        ("es", "canción"): [1],
    }
    corpus_df = documents(
        spark,
        [(lang, n, None, text) for lang in texts for n, text in enumerate(texts[lang])],
    )
    queries_df = table(
        spark,
        "query_id bigint, index_id string, query_text string",
        [(n, *q) for n, q in enumerate(expected_hits)],
    )
    languages_df = materialize(index_languages(corpus_df, TITLE_AND_BODY.searchable))
    assert dict(languages_df.collect()) == {lang: lang for lang in texts}
    stemmed_index = CorpusIndex(
        stem_columns(corpus_df, TITLE_AND_BODY.searchable, languages_df)
    )
    hits_df = match_any(
        stemmed_index, stem_columns(queries_df, ["query_text"], languages_df)
    )
    assert collect_sorted_rows(hits_df, "query_id", "doc_id") == [
        (n, doc_id)
        for n, doc_ids in enumerate(expected_hits.values())
        for doc_id in doc_ids
    ]
