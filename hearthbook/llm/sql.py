"""DuckDB reference implementation of the benchmark overlap query, as a plain join on all word windows. Used in tests."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT is_item, id, unnest(words) AS word, unnest(range(len(words))) AS first_word, least(len(words), 10) AS size
    FROM worded
), ahead AS (
    SELECT *, list(word) OVER onward AS run FROM placed
    WINDOW onward AS (PARTITION BY is_item, id ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), item_windows AS (
    SELECT id AS item_id, size, array_to_string(run, ' ') AS passage FROM ahead WHERE is_item AND len(run) = size
), doc_windows AS (
    SELECT id AS doc_id, first_word, array_to_string(run[1:wanted], ' ') AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS wanted FROM ahead WHERE NOT is_item)
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(first_word, first_word + size)) AS word
    FROM doc_windows JOIN item_windows USING (passage)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON doc_id = id
WHERE NOT is_item
"""
