"""DuckDB reference SQL for the run log reports."""

SCALING_REPORT = """
WITH used AS (
    SELECT * FROM run_log WHERE n IS NOT NULL AND nodes IS NOT NULL AND a_ct IS NOT NULL AND isfinite(elap_sec)),
sizes AS (
    SELECT n, (row_number() OVER (ORDER BY n) - 1)::INTEGER AS idx, avg(a_ct) AS mean_a_ct,
           round(mean_a_ct, (1 - floor(log10(greatest(abs(mean_a_ct), 1e-30))))::INTEGER) AS rounded
    FROM used GROUP BY n)
SELECT nodes, n, nodes || IF(nodes = 1, ' node', ' nodes') AS label, idx, mean_a_ct,
       replace(replace(replace(printf('%.1e', rounded), '.0e', 'e'), 'e+0', 'e+'), 'e-0', 'e-') AS tick,
       avg(elap_sec) AS mean_sec
FROM used JOIN sizes USING (n) GROUP BY ALL
"""

SCALING_SERIES = f"""
SELECT nodes, label, list(struct_pack(idx, mean_sec) ORDER BY idx) AS points FROM ({SCALING_REPORT}) GROUP BY ALL
"""

FIRST_RUNS = """
SELECT (row_number() OVER (ORDER BY n NULLS LAST, time_ms NULLS LAST, run_id))::INTEGER AS position,
       run_id, n, nodes, a_ct, elap_sec, time_ms
FROM run_log QUALIFY position <= 1000
"""

NODE_SPEEDUP = """
SELECT *, max(mean_sec) FILTER (nodes = 1) OVER (PARTITION BY n) / mean_sec AS speedup, speedup / nodes AS efficiency
FROM (SELECT n, nodes, count(*) AS runs, avg(elap_sec) AS mean_sec FROM run_log
      WHERE m IS NULL AND n IS NOT NULL AND nodes >= 1 AND isfinite(elap_sec) AND elap_sec > 0 GROUP BY ALL)
"""

SLOW_RUNS = """
SELECT run_id, n, nodes, elap_sec, quantile_disc(elap_sec, 0.5) OVER (PARTITION BY m, n, p, nodes) AS median_sec,
       elap_sec / median_sec AS slowdown
FROM run_log WHERE n IS NOT NULL AND nodes IS NOT NULL AND isfinite(elap_sec) AND elap_sec > 0
QUALIFY elap_sec > 2 * median_sec
"""

RUN_LOG_AUDIT = """
WITH shaped AS (SELECT *, coalesce(m, n)::DOUBLE AS height, coalesce(p, n)::DOUBLE AS width FROM run_log),
compared AS (
    SELECT run_id, 'pooled_density' AS problem, d AS figure, (a_ct + b_ct) / (height * n + n * width) AS formula
    FROM shaped
    UNION ALL SELECT run_id, 'product_density', c_den, c_ct / (height * width) FROM shaped
    UNION ALL SELECT run_id, 'mean_norm', ab_norm, sqrt(a_norm * b_norm) FROM shaped WHERE a_norm * b_norm >= 0
    UNION ALL SELECT run_id, 'norm_bound', c_norm, a_norm * b_norm FROM shaped WHERE c_norm > a_norm * b_norm)
SELECT run_id, problem FROM compared
WHERE isfinite(figure) AND isfinite(formula) AND abs(figure - formula) > 1e-6 * abs(formula)
UNION ALL SELECT run_id, 'incomplete' FROM run_log
WHERE time_ms IS NULL OR nodes IS NULL OR elap_sec IS NULL OR n IS NULL OR a_ct IS NULL
UNION ALL SELECT run_id, 'duration' FROM run_log WHERE isfinite(elap_sec) AND elap_sec <= 0
UNION ALL SELECT unnest(ids[2:]), 'repeat'
FROM (SELECT * EXCLUDE (run_id), list(run_id ORDER BY run_id) AS ids FROM run_log GROUP BY ALL)
"""
