"""DuckDB reference SQL for the text queries."""

_LINES = r"""
lines AS (
    SELECT *, [piece FOR piece IN regexp_split_to_array(line_text, '[\p{Z}\t-\r\x1c-\x1f\x{85}]')
               IF piece <> ''] AS words
    FROM text_lines),
tokens AS (SELECT file_id, line_no, unnest(words) AS word FROM lines)
"""

WORD_COUNTS = f"WITH {_LINES} SELECT word, count(*) AS count FROM tokens GROUP BY word"

WORD_RANKING = f"SELECT *, row_number() OVER (ORDER BY count DESC, word) AS position FROM ({WORD_COUNTS})"

TEXT_STATS_PER_FILE = f"""
WITH {_LINES},
per_file AS (
    SELECT file_id, count(*) AS line_count, count(*) FILTER (len(words) = 0) AS blank_lines,
           sum(length(line_text))::BIGINT AS char_count, max(length(line_text)) AS longest_line,
           sum(len(words))::BIGINT AS word_count
    FROM lines GROUP BY file_id)
SELECT per_file.*, count(word) AS distinct_words, first(word ORDER BY uses DESC, word) AS top_word
FROM per_file LEFT JOIN (SELECT file_id, word, count(*) AS uses FROM tokens GROUP BY ALL) USING (file_id)
GROUP BY ALL
"""

WORD_FILE_MATRIX = f"""
WITH {_LINES}
SELECT row_no, dense_rank() OVER (ORDER BY word) AS col_no, val, file_id, word
FROM (SELECT file_id, word, count(*) AS val FROM tokens GROUP BY ALL)
JOIN (SELECT DISTINCT file_id, dense_rank() OVER (ORDER BY file_id) AS row_no FROM text_lines) USING (file_id)
"""

WORD_COOCCURRENCE = f"""
WITH {_LINES}, once AS (SELECT DISTINCT * FROM tokens)
SELECT x.word AS left_word, y.word AS right_word, count(*) AS line_count
FROM once x JOIN once y ON x.file_id = y.file_id AND x.line_no = y.line_no AND x.word < y.word
GROUP BY ALL HAVING count(*) >= 2 AND 1000 * count(*) >= (SELECT count(*) FROM text_lines)
"""
