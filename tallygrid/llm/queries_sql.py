"""Brute-force DuckDB SQL reference implementations of the two word n-gram queries."""

SUBSTRING_DEDUP = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT doc, place,
           list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS run
    FROM words QUALIFY len(run) = 35),
repeats AS (SELECT doc, place FROM windows QUALIFY count(*) OVER (PARTITION BY run) > 1),
kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN (SELECT doc, unnest(range(place, place + 35)) AS place FROM repeats) USING (doc, place)
    GROUP BY doc)
SELECT doc_id, len(docs.words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc)
"""

_LOWER_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_DECONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_LOWER_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_LOWER_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
item_windows AS (
    SELECT item_id, words[place:place + width - 1] AS run
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items WHERE width > 0)),
doc_windows AS (
    SELECT doc, place,
           list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)),
hits AS (
    SELECT doc, item_id::VARCHAR AS item, unnest(range(place, place + len(run))) AS hit
    FROM (SELECT doc, place, ahead[1:width] AS run FROM doc_windows, (SELECT DISTINCT width FROM items))
    JOIN item_windows USING (run)),
per_doc AS (
    SELECT doc, count(DISTINCT hit) AS hits, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN per_doc USING (doc)
"""
