"""DuckDB reference SQL for the matrix product variants and checks."""

from tallygrid.plans.operands_sql import RECTANGULAR, SQUARE, build_product_sql

_TRANSPOSE = "(SELECT col_no AS row_no, row_no AS col_no, val FROM {})"

MATRIX_STATS = f"""
WITH {SQUARE},
figures AS (
    SELECT 'A' AS matrix, count(*) AS cell_count, sum(val * val) AS squares FROM a
    UNION ALL SELECT 'B', count(*), sum(val * val) FROM b
    UNION ALL SELECT 'C', count(*), sum(val * val) FROM c)
SELECT matrix, cell_count, (n::HUGEINT * n - cell_count)::DECIMAL(38, 0) AS zero_count,
       cell_count / greatest(n::HUGEINT * n, 1) AS density, sqrt(coalesce(squares, 0)) AS norm
FROM figures, shape
"""

PRODUCT_TERMS = f"""
WITH {SQUARE}
SELECT a.row_no, a.col_no AS inner_no, b.col_no, a.val * b.val AS val FROM a JOIN b ON a.col_no = b.row_no
"""

BLOCK_LOADS = f"""
WITH {SQUARE},
grid AS (SELECT g, (n + g - 1) // g AS s, unnest(range(1, g + 2)) AS t FROM shape),
entries AS (
    SELECT (row_no + s - 1) // s AS bi, (2 * col_no + s - 1) // s AS bj, t AS bk, 'A' AS side, g, s FROM a, grid
    UNION ALL SELECT t, (2 * row_no + s - 1) // s, (col_no + s - 1) // s, 'B', g, s FROM b, grid)
SELECT bi, bj, bk, count(*) FILTER (side = 'A') AS a_entries, count(*) FILTER (side = 'B') AS b_entries,
       g, s AS grp_size, (sum(count(*)) OVER () // count(*) OVER ())::BIGINT AS grp_cnt_avg
FROM entries GROUP BY bi, bj, bk, g, s
"""

MULTIPLY_BLOCKED = f"""
(WITH {SQUARE} SELECT 'square' AS pair, * FROM c) UNION ALL (WITH {RECTANGULAR} SELECT 'rect', * FROM c)
"""

BLOCK_PARTIALS = f"""
WITH {RECTANGULAR}
SELECT ceil(2 * a.col_no / ceil(greatest(m, n, p) / g))::BIGINT AS bj, a.row_no, b.col_no,
       sum(a.val * b.val)::BIGINT AS val
FROM shape, a JOIN b ON a.col_no = b.row_no GROUP BY ALL HAVING sum(a.val * b.val) <> 0
"""

VALIDATE_MATRIX_WRITES = """
WITH flawed AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY matrix, seq) > 1 THEN 'redelivered'
                   WHEN row_no IS NULL OR col_no IS NULL OR val IS NULL THEN 'incomplete'
                   WHEN row_no < 1 OR col_no < 1 OR (matrix = 'B' AND col_no > 10) THEN 'out_of_range'
                   WHEN val = 0 THEN 'zero' END AS flaw
    FROM (SELECT 'A' AS matrix, * FROM rect_a_writes UNION ALL SELECT 'B', * FROM rect_b_writes))
SELECT matrix, verdict, count(*) AS writes, min(seq) AS first_seq
FROM (SELECT *, coalesce(flaw, IF(seq < max(seq) OVER (PARTITION BY matrix, row_no, col_no, flaw),
                                  'overwritten', 'stored')) AS verdict
      FROM flawed)
GROUP BY ALL
"""

PRODUCT_COST_FORECAST = f"""
WITH {SQUARE},
loads AS (
    SELECT *, a_entries * b_entries AS terms
    FROM (SELECT col_no AS inner_no, count(*) AS a_entries FROM a GROUP BY ALL)
    JOIN (SELECT row_no AS inner_no, count(*) AS b_entries FROM b GROUP BY ALL) USING (inner_no))
SELECT (row_number() OVER ranking)::INTEGER AS position, *, terms / sum(terms) OVER () AS share,
       sum(terms) OVER ranking / sum(terms) OVER () AS running_share
FROM loads WINDOW ranking AS (ORDER BY terms DESC, inner_no) QUALIFY position <= 100
"""

VERIFY_STORED_PRODUCT = f"""
WITH {SQUARE}
SELECT axis, idx, sum(val)::BIGINT AS expected_sum, sum(val)::BIGINT AS stored_sum
FROM (SELECT 'row' AS axis, row_no AS idx, val FROM c UNION ALL SELECT 'col', col_no, val FROM c)
GROUP BY ALL HAVING sum(val) <> 0
"""

_PREVIOUS_CELLS = """(
    SELECT row_no, col_no, arg_max(val, seq) AS val FROM {}
    WHERE epoch_us(sent_at) < epoch_us(TIMESTAMP '2024-03-31') GROUP BY ALL)"""

REFRESH_PRODUCT = f"""
WITH {RECTANGULAR}, earlier AS ({build_product_sql(_PREVIOUS_CELLS.format("a_writes"), _PREVIOUS_CELLS.format("b_writes"))})
SELECT row_no, col_no, coalesce(earlier.val, 0) AS old_val, coalesce(c.val, 0) AS new_val
FROM earlier FULL JOIN c USING (row_no, col_no) WHERE old_val <> new_val
"""

MULTIPLY_CHAIN = f"WITH {RECTANGULAR} {build_product_sql(_TRANSPOSE.format('a'), 'c')}"

_NORMALIZED_ROWS = "(SELECT row_no, col_no, abs(val) / sum(abs(val)) OVER (PARTITION BY row_no) AS val FROM {})"

MULTIPLY_REAL_VALUED = f"""
WITH {SQUARE}
SELECT x.row_no, y.col_no, sum(x.val * y.val) AS val
FROM {_NORMALIZED_ROWS.format("a")} x JOIN {_NORMALIZED_ROWS.format("b")} y ON x.col_no = y.row_no GROUP BY ALL
"""

GRAM_MATRIX = f"WITH {SQUARE} SELECT * FROM ({build_product_sql(_TRANSPOSE.format('b'), 'b')}) WHERE row_no <= col_no"

MASKED_PRODUCT = f"""
WITH {SQUARE},
walked AS MATERIALIZED (SELECT b.row_no, b.col_no, a.col_no AS inner_no, a.val FROM b JOIN a USING (row_no))
SELECT w.row_no, w.col_no, count(*) AS shared, sum(w.val * a.val)::BIGINT AS val
FROM walked w JOIN a ON a.row_no = w.col_no AND a.col_no = w.inner_no GROUP BY ALL
"""

PRODUCT_TOP_CELLS = f"""
WITH {SQUARE}
SELECT row_no, (row_number() OVER (PARTITION BY row_no ORDER BY val DESC, col_no))::INTEGER AS position, col_no, val
FROM c QUALIFY position <= 3
"""

SIMILAR_COLUMNS = f"""
WITH {SQUARE}, weighted AS (SELECT *, sum(val * val) OVER (PARTITION BY col_no) AS mass FROM a)
SELECT x.col_no AS left_col, y.col_no AS right_col, sum(x.val * y.val)::BIGINT AS dot,
       dot / sqrt(x.mass * y.mass) AS cosine
FROM weighted x JOIN weighted y ON x.row_no = y.row_no AND x.col_no < y.col_no
GROUP BY x.col_no, y.col_no, x.mass, y.mass HAVING dot > 0 AND 4 * dot::HUGEINT * dot >= x.mass * y.mass
"""

MATRIX_POWER = f"""
WITH {SQUARE}, squared AS ({build_product_sql("b", "b")}), cubed AS ({build_product_sql("squared", "b")})
{build_product_sql("cubed", "b")}
"""
