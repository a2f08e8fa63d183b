"""DuckDB SQL reference queries for the expected output of the ``matching`` jobs."""

from lexlake.jobs.inputs_sql import HITS, INDEX, REQUESTS, saved_queries_cte, tokens


def _edit_distance_sql(left: str, right: str) -> str:
    """Return SQL for the edit distance in code points. DuckDB counts bytes, so non-ASCII pairs are remapped to ASCII."""

    def remap_to_ascii(expr: str) -> str:
        return f"""array_to_string(list_transform(string_split({expr}, ''), lambda letter:
            chr(list_position(list_sort(list_distinct(string_split({left} || {right}, ''))), letter))), '')"""

    return f"""if(strlen({left} || {right}) = length({left} || {right}), levenshtein({left}, {right}),
        levenshtein({remap_to_ascii(left)}, {remap_to_ascii(right)}))::INT"""


MATCH_ANY = f"WITH {INDEX}, {saved_queries_cte('terms')}, {HITS} SELECT query_id AS search_id, doc_id, index_id FROM hits"

PHRASE_SEARCH = f"""
WITH RECURSIVE {INDEX}, {saved_queries_cte("phrase")},
phrases AS (
    SELECT query_id, index_id, {tokens("query_text")} AS words, greatest(coalesce(slop, 0), 0)::BIGINT AS slop
    FROM queries),
partial AS (
    SELECT query_id, index_id, words, slop, doc_id, field, position AS start, position AS reached, 1 AS n_words
    FROM phrases JOIN occurrences USING (index_id) WHERE term = words[1]
    UNION
    SELECT query_id, index_id, words, slop, doc_id, field, start, position, n_words + 1
    FROM partial JOIN occurrences USING (index_id, doc_id, field)
    WHERE term = words[n_words + 1] AND position > reached AND position - start - n_words <= slop)
SELECT query_id AS search_id, doc_id, field, count(DISTINCT start) AS n_starts, min(start) AS first_position
FROM partial WHERE n_words = len(words) GROUP BY ALL"""

BOOLEAN_SEARCH = f"""
WITH {INDEX}, {saved_queries_cte("boolean")},
written AS (
    SELECT query_id, index_id, unnest(string_split(query_text, ' ')) AS clause,
        generate_subscripts(string_split(query_text, ' '), 1) AS place
    FROM queries),
clauses AS (
    SELECT *, regexp_extract(clause, '(?s)^([+-]?)(?:(title|body):)?(.*)$', ['sign', 'field', 'text']) AS part,
        {tokens("part['text']")} AS words
    FROM written WHERE len(words) > 0),
verdicts AS (
    SELECT query_id, doc_id, place, part.sign AS sign,
        bool_or(part.field IN ('', field) AND list_has_any(terms, words)) AS holds
    FROM clauses JOIN fields USING (index_id) GROUP BY ALL)
SELECT query_id AS search_id, doc_id, count(*) FILTER (sign = '' AND holds) AS optional_met
FROM verdicts GROUP BY query_id, doc_id
HAVING bool_and(sign <> '+' OR holds) AND NOT bool_or(sign = '-' AND holds)
    AND (bool_or(sign = '+') OR optional_met > 0)"""

WILDCARD_SEARCH = f"""
WITH {INDEX}, {saved_queries_cte("wildcard")}
SELECT query_id AS search_id, doc_id, count(DISTINCT term) AS n_terms, count(*) AS n_occurrences
FROM queries JOIN occurrences USING (index_id)
WHERE NOT regexp_matches(query_text, '[%_]') AND term LIKE translate(lower(query_text), '*?', '%_') GROUP BY ALL"""

FUZZY_SEARCH = f"""
WITH {INDEX}, {saved_queries_cte("fuzzy")}, {HITS},
near AS (
    SELECT query_id, index_id, q.term AS word, v.term, {_edit_distance_sql("q.term", "v.term")} AS distance
    FROM query_terms q JOIN vocabulary v USING (index_id) WHERE abs(length(q.term) - length(v.term)) <= 2),
nearest AS (
    SELECT query_id, doc_id, word, min(distance) AS distance FROM near JOIN postings USING (index_id, term)
    WHERE distance <= if(length(word) >= 6, 2, 1) GROUP BY ALL)
SELECT query_id AS search_id, doc_id, count(*) AS matched_tokens, sum(distance)::BIGINT AS total_distance
FROM nearest GROUP BY ALL"""

TERM_COMPLETION = f"""
WITH {INDEX}, {saved_queries_cte("prefix")}
SELECT query_id AS search_id, row_number() OVER (PARTITION BY query_id ORDER BY df DESC, term)::INT AS rank,
    term, df AS n_docs
FROM queries JOIN vocabulary USING (index_id) WHERE starts_with(term, {tokens("query_text")}[-1]) QUALIFY rank <= 10"""

SPELLING_SUGGESTIONS = f"""
WITH {INDEX}, {REQUESTS}, {HITS},
unknown AS (
    SELECT index_id, term, count(*) AS n_requests FROM query_terms ANTI JOIN vocabulary USING (index_id, term)
    WHERE index_id IS NOT NULL GROUP BY ALL),
compared AS MATERIALIZED (
    SELECT index_id, u.term, v.term AS suggestion, df
    FROM unknown u JOIN vocabulary v USING (index_id) WHERE abs(length(u.term) - length(v.term)) <= 2),
best AS (
    SELECT index_id, term, suggestion, {_edit_distance_sql("term", "suggestion")} AS distance FROM compared WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY index_id, term ORDER BY distance, df DESC, suggestion) = 1)
SELECT * FROM unknown LEFT JOIN best USING (index_id, term)"""

FILTERED_SEARCH = f"""
WITH {INDEX}, {saved_queries_cte("filtered")}, {HITS}
SELECT query_id AS search_id,
    row_number() OVER (PARTITION BY query_id ORDER BY published_at DESC NULLS LAST, doc_id)::INT AS rank,
    doc_id, published_at, title, count(*) OVER (PARTITION BY query_id) AS total_hits
FROM hits JOIN docs USING (index_id, doc_id) JOIN queries USING (query_id)
WHERE (limits.category IS NULL OR category = limits.category OR starts_with(category, limits.category || '/'))
    AND (limits.published_from IS NULL OR published_at >= limits.published_from)
    AND (limits.published_to IS NULL OR published_at < limits.published_to)
QUALIFY rank <= 10"""

FACET_COUNTS = f"""
WITH {INDEX}, {saved_queries_cte("report")}, {HITS},
paths AS (
    SELECT query_id, list_filter(string_split(coalesce(category, ''), '/'), lambda part: part <> '') AS parts
    FROM hits JOIN docs USING (index_id, doc_id)),
levels AS (SELECT *, unnest(if(len(parts) = 0, [0], generate_series(1, len(parts))))::INT AS depth FROM paths)
SELECT query_id AS search_id, concat('/', array_to_string(parts[1:depth], '/')) AS facet, depth, count(*) AS n_hits
FROM levels GROUP BY ALL"""

HIT_HISTOGRAM = f"""
WITH {INDEX}, {saved_queries_cte("report")}, {HITS},
dated AS (
    SELECT query_id, doc_id, date_trunc('month', published_at)::DATE AS month_start
    FROM hits JOIN docs USING (index_id, doc_id) WHERE published_at IS NOT NULL),
months AS (
    SELECT query_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated GROUP BY query_id)
SELECT query_id AS search_id, month_start, count(doc_id) AS n_hits,
    sum(count(doc_id)) OVER (PARTITION BY query_id ORDER BY month_start)::BIGINT AS running_hits
FROM months LEFT JOIN dated USING (query_id, month_start) GROUP BY query_id, month_start"""

HIT_HIGHLIGHTS = rf"""
WITH {INDEX}, {saved_queries_cte("report")}, {HITS},
cut AS (
    SELECT query_id, doc_id, title, {tokens("query_text")} AS words,
        regexp_extract_all(coalesce(title, ''), '(?s)[\p{{L}}\p{{N}}]+|.') AS pieces
    FROM hits JOIN docs USING (index_id, doc_id) JOIN queries USING (query_id))
SELECT query_id AS search_id, doc_id,
    if(len(pieces) = 0, title, array_to_string(list_transform(pieces, lambda piece:
        if(list_contains(words, lower(piece)), '<b>' || piece || '</b>', piece)), '')) AS marked_title,
    len(list_filter(pieces, lambda piece: list_contains(words, lower(piece)))) AS n_marks
FROM cut"""

SIGNIFICANT_TERMS = f"""
WITH {INDEX}, {saved_queries_cte("report")}, {HITS},
among_hits AS (
    SELECT query_id, index_id, term, count(DISTINCT doc_id) AS hit_docs
    FROM hits JOIN postings USING (index_id, doc_id) ANTI JOIN query_terms USING (query_id, term) GROUP BY ALL),
shares AS (
    SELECT query_id, term, hit_docs, df, hit_docs / total_hits AS p, df / n_docs AS q, (p - q) * p / q AS score
    FROM among_hits JOIN vocabulary USING (index_id, term) JOIN sizes USING (index_id)
        JOIN (SELECT query_id, count(*) AS total_hits FROM hits GROUP BY ALL) USING (query_id)
    WHERE field = 'body')
SELECT query_id AS search_id,
    row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, term)::INT AS rank,
    term, hit_docs, df AS index_docs, score
FROM shares WHERE hit_docs >= 2 AND p > q QUALIFY rank <= 10"""
