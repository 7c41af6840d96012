"""DuckDB reference SQL for the exact corpus queries. Tests compare each query's output against its reference."""

import string

_TEXTS = "SELECT doc_id, coalesce(text, '') AS text FROM documents"


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(text) AS text_sha256
FROM ({_TEXTS}) WINDOW copies AS (PARTITION BY text)
"""

REPEATED_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM ({_TEXTS})),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split),
keyed AS (SELECT *, regexp_replace({_ascii_lower("line")}, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS key FROM lines),
repeated AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> owner) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (owner IS NULL OR doc_id = owner), ''))
           AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key) GROUP BY doc_id
"""

_WORDS = (
    rf"regexp_extract_all({_ascii_lower('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM ({_TEXTS})),
items AS (FROM (SELECT item_id::VARCHAR AS item, {_WORDS} AS words FROM benchmark) WHERE len(words) > 0),
windows AS (
    SELECT item, unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS passage FROM items),
passages AS (
    SELECT doc_id, size, first,
           list(word) OVER (PARTITION BY doc_id, size ORDER BY first ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING)
               AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM docs),
         (SELECT DISTINCT len(passage) AS size FROM windows)),
hits AS (SELECT doc_id, item, unnest(range(first, first + size)) AS word FROM passages JOIN windows USING (passage))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
