"""DuckDB reference SQL for the iterative queries that have an exact result."""

from tallygrid.plans.operands_sql import SQUARE

_MATRIX_VECTOR_PRODUCT = "(SELECT row_no, sum(val * weight) AS y FROM a JOIN x{} USING (col_no) GROUP BY row_no)"

_POWER_STEPS = ", ".join(
    f"""x{step + 1} AS MATERIALIZED (
        SELECT col_no, coalesce(z / nullif(sqrt(sum(z * z) OVER ()), 0), 0) AS weight
        FROM (SELECT col_no, sum(val * y) AS z FROM a JOIN {_MATRIX_VECTOR_PRODUCT.format(step)} USING (row_no) GROUP BY col_no))"""
    for step in range(10)
)

DOMINANT_DIRECTION = f"""
WITH {SQUARE}, x0 AS (SELECT DISTINCT col_no, 1::DOUBLE AS weight FROM a), {_POWER_STEPS}
SELECT *, (SELECT sqrt(sum(y * y)) FROM {_MATRIX_VECTOR_PRODUCT.format(10)}) AS stretch FROM x10
"""

_PAGERANK_STEPS = ", ".join(f"""s{step + 1} AS MATERIALIZED (
        SELECT idx, v, is_sink,
               0.15 / v + 0.85 * (coalesce(inflow, 0) + sum(IF(is_sink, s.score, 0)) OVER () / v) AS score
        FROM s{step} s LEFT JOIN (
            SELECT col_no, sum(weight * score) AS inflow FROM links JOIN s{step} ON idx = row_no GROUP BY col_no
        ) ON col_no = idx)""" for step in range(20))

STATIONARY_RANK = f"""
WITH {SQUARE},
links AS MATERIALIZED (SELECT *, abs(val) / sum(abs(val)) OVER (PARTITION BY row_no) AS weight FROM a),
s0 AS MATERIALIZED (
    SELECT idx, count(*) OVER () AS v, idx NOT IN (SELECT row_no FROM a) AS is_sink, 1 / v AS score
    FROM (SELECT row_no AS idx FROM a UNION SELECT col_no FROM a)),
{_PAGERANK_STEPS}
SELECT idx, score FROM s20
"""

INDEPENDENT_BLOCKS = f"""
WITH RECURSIVE {SQUARE},
links AS MATERIALIZED (
    SELECT DISTINCT unnest([row_no, col_no]) AS source, unnest([col_no, row_no]) AS target
    FROM (FROM a UNION ALL FROM b)),
lowest(idx, group_id) USING KEY (idx) AS (
    SELECT DISTINCT source, source FROM links
    UNION ALL
    SELECT target, min(changed.group_id)
    FROM lowest changed JOIN links ON source = changed.idx JOIN recurring.lowest known ON known.idx = target
    WHERE changed.group_id < known.group_id GROUP BY target)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest
"""

HOP_DISTANCES = f"""
WITH RECURSIVE {SQUARE},
reached(idx, hops, next_idx) USING KEY (idx) AS (
    (SELECT col_no, 0, NULL::BIGINT FROM a GROUP BY col_no ORDER BY count(*) DESC, col_no LIMIT 1)
    UNION ALL
    SELECT row_no, min(frontier.hops) + 1, min(col_no)
    FROM reached frontier JOIN a ON col_no = frontier.idx ANTI JOIN recurring.reached known ON known.idx = row_no
    GROUP BY row_no)
SELECT * FROM reached
"""
