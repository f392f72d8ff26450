"""DuckDB common table expressions for the operands ``a`` and ``b`` and their product ``c``."""


def build_product_sql(left: str, right: str) -> str:
    return f"""
    SELECT x.row_no, y.col_no, sum(x.val * y.val)::BIGINT AS val
    FROM {left} x JOIN {right} y ON x.col_no = y.row_no
    GROUP BY ALL HAVING sum(x.val * y.val) <> 0"""


SQUARE = f"""
a AS (SELECT * FROM matrix_a WHERE row_no >= 1 AND col_no >= 1 AND val <> 0),
b AS (SELECT * FROM matrix_b WHERE row_no >= 1 AND col_no >= 1 AND val <> 0),
c AS ({build_product_sql("a", "b")}),
shape AS (
    SELECT coalesce(max(greatest(row_no, col_no)), 0) AS n, n AS m, n AS p,
           greatest(1, round(sqrt(sqrt(count(*) / 4))))::BIGINT AS g
    FROM (FROM a UNION ALL FROM b))
"""

RECTANGULAR = f"""
a_writes AS (SELECT * FROM rect_a_writes WHERE row_no >= 1 AND col_no >= 1 AND val <> 0),
b_writes AS (SELECT * FROM rect_b_writes WHERE row_no >= 1 AND col_no BETWEEN 1 AND 10 AND val <> 0),
a AS (SELECT row_no, col_no, arg_max(val, seq) AS val FROM a_writes GROUP BY ALL),
b AS (SELECT row_no, col_no, arg_max(val, seq) AS val FROM b_writes GROUP BY ALL),
c AS ({build_product_sql("a", "b")}),
shape AS (
    SELECT m, n, p,
           greatest(1, round(sqrt(sqrt(cells / nullif(m * n + n * p, 0) * greatest(m, n, p) ** 2 / 2))))::BIGINT AS g
    FROM (SELECT coalesce((SELECT max(row_no) FROM a), 0) AS m,
                 greatest((SELECT max(col_no) FROM a), (SELECT max(row_no) FROM b), 0) AS n,
                 10::BIGINT AS p,
                 (SELECT count(*) FROM a) + (SELECT count(*) FROM b) AS cells))
"""
