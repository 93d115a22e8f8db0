"""DuckDB reference queries for the corpus queries that can be expressed in SQL."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents
),
starts AS (
    SELECT doc_id, w, unnest(generate_series(1, greatest(len(w) - 4, least(len(w), 1)))) AS i
    FROM words
),
shingles AS (SELECT DISTINCT doc_id, array_to_string(w[i:i + 4], ' ') AS shingle FROM starts),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other_id
)
SELECT doc_id, n AS n_shingles, min(other_id) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2
"""

_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH
texts AS (SELECT doc_id, {_WORDS} AS w FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS w, least(len(w), 10) AS n FROM benchmark),
windows AS (
    SELECT item, n, array_to_string(w[i:i + n - 1], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, len(w) - n + 1)) AS i FROM items WHERE n > 0)
),
passages AS (
    SELECT doc_id, i, array_to_string(w[i:i + n - 1], ' ') AS phrase
    FROM (
        SELECT *, unnest(generate_series(1, len(w) - n + 1)) AS i
        FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM windows)) AS n FROM texts)
    )
),
hits AS (
    SELECT doc_id, item, unnest(range(i, i + n)) AS word FROM passages JOIN windows USING (phrase)
)
SELECT doc_id, len(any_value(w)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
