"""DuckDB reference SQL for the runtime model."""

# Each exponent is the regression slope on that predictor's residuals after regressing it on the other predictor.
FIT_RUNTIME_MODEL = """
WITH used AS (
    SELECT ln(a_ct) AS s, ln(nodes) AS k, ln(elap_sec) AS t FROM run_log
    WHERE m IS NULL AND a_ct > 0 AND nodes > 0 AND elap_sec > 0 AND isfinite(elap_sec)),
apart AS (SELECT *, s - k * regr_slope(s, k) OVER () AS own_s, k - s * regr_slope(k, s) OVER () AS own_k FROM used),
slopes AS (
    SELECT regr_slope(t, own_s) AS size_exponent, regr_slope(t, own_k) AS nodes_exponent
    FROM apart WHERE isfinite(own_s) AND isfinite(own_k) HAVING var_pop(own_s) > 1e-12 * var_pop(s)),
rest AS (SELECT *, t - size_exponent * s - nodes_exponent * k AS level FROM used LEFT JOIN slopes ON TRUE)
SELECT count(*) AS runs, avg(level) AS intercept, max(size_exponent) AS size_exponent,
       max(nodes_exponent) AS nodes_exponent, stddev_pop(level) AS log_rmse
FROM rest
"""
