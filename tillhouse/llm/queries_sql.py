"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS_SQL = rf"regexp_extract_all({_ASCII_LOWER_SQL.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parts AS (
    SELECT page_id,
           {_ASCII_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark
), item_starts AS (
    SELECT *, unnest(range(1, len(words) - size + 2)) AS i FROM items WHERE size > 0
), windows AS (
    SELECT DISTINCT item_id, size, array_to_string(words[i : i + size - 1], ' ') AS passage FROM item_starts
), docs AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS i,
           unnest([array_to_string(words[k : k + size - 1], ' ') FOR k IN range(1, len(words) - size + 2)]) AS passage
    FROM docs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(i, i + size)) AS word_no FROM passages JOIN windows USING (passage)
), totals AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""
