"""DuckDB reference queries for the corpus jobs with exact results, written for clarity rather than scale."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NORMALIZED_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAPS = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_NORMALIZED_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
item_windows AS (
    SELECT item_id, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0),
doc_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM items WHERE width > 0)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(start, start + width)) AS place
    FROM doc_windows JOIN item_windows USING (phrase)),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)"""

REPEATED_PASSAGES = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word, len(words) AS size FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS phrase
    FROM placed),
judged AS (
    SELECT *, place + 20 <= size AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeats
    FROM windows),
covered AS (
    SELECT doc_id, place, word, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
