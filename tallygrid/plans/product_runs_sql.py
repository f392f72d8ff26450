"""DuckDB reference SQL for the matrix product jobs."""

from tallygrid.plans.operands_sql import RECTANGULAR, SQUARE, build_product_sql

_MEASURES = """
sizes AS (
    SELECT * FROM shape,
        (SELECT count(*) AS a_ct, sqrt(coalesce(sum(val * val), 0)) AS a_norm FROM a),
        (SELECT count(*) AS b_ct, sqrt(coalesce(sum(val * val), 0)) AS b_norm FROM b),
        (SELECT count(*) AS c_ct, sqrt(coalesce(sum(val * val), 0)) AS c_norm FROM c)),
measures AS (
    SELECT m, n, p, a_ct, b_ct, c_ct,
           a_ct / nullif(m::HUGEINT * n, 0) AS a_den, b_ct / nullif(n::HUGEINT * p, 0) AS b_den,
           c_ct / nullif(m::HUGEINT * p, 0) AS c_den, (a_ct + b_ct) / nullif(n::HUGEINT * (m + p), 0) AS d,
           c_den / nullif(d, 0) AS rel_den, a_norm, b_norm, c_norm, sqrt(a_norm * b_norm) AS ab_norm, g
    FROM sizes)
"""

MULTIPLY_SQUARE = f"WITH {SQUARE} SELECT * FROM c"

MULTIPLY_RECTANGULAR = f"WITH {RECTANGULAR} SELECT * FROM c"

# The square run record, excluding the two nondeterministic timing columns.
SQUARE_RUN_MEASURES = f"""
WITH {SQUARE}, {_MEASURES}
SELECT * EXCLUDE (m, p), (n::HUGEINT * n)::DECIMAL(38, 0) AS nn, g * g AS gg, round((a_ct + b_ct) / 2)::BIGINT AS dnn,
       round((a_ct + b_ct) / (2 * g * g))::BIGINT AS dnn_gg, 1::BIGINT AS nodes
FROM measures
"""

RECT_RUN_RECORD = f"WITH {RECTANGULAR}, {_MEASURES} SELECT * FROM measures"

LOAD_MATRIX_WRITES = (
    f"WITH {RECTANGULAR} SELECT row_no || '-' || col_no AS cell_id, * FROM a"
)

DENSE_ROWS_EXPORT = f"""
WITH {RECTANGULAR},
places AS (SELECT row_no, unnest(range(1, 11)) AS col_no FROM (SELECT unnest(range(1, m + 1)) AS row_no FROM shape))
SELECT row_no, list(coalesce(val, 0) ORDER BY col_no) AS cells,
       string_agg(coalesce(val, 0) || ',', '' ORDER BY col_no) AS line
FROM places LEFT JOIN c USING (row_no, col_no) GROUP BY row_no
"""

MULTIPLY_SHARED_OPERAND = f"""
WITH {SQUARE} SELECT 'AB' AS product, * FROM c UNION ALL SELECT 'AA', * FROM ({build_product_sql("a", "a")})
"""
