"""DuckDB SQL reference queries for the final output of each streaming job."""

from tallygrid.plans.documents_sql import WRITES
from tallygrid.plans.jobs_sql import APPLY_JOB_PATCHES
from tallygrid.plans.product_runs_sql import MULTIPLY_RECTANGULAR
from tallygrid.plans.profiles_sql import build_unpivot_sql
from tallygrid.plans.text_sql import WORD_COUNTS

STREAM_PASSENGER_WRITES = f"""
WITH {WRITES}
SELECT d.*, coalesce(u.seq, w.seq) AS last_seq
FROM replayed d JOIN last_whole w USING (passengerid) LEFT JOIN later_updates u USING (passengerid)
"""

STREAM_VALUE_PROFILE = f"""
WITH {WRITES} SELECT field, val, count(*) AS count FROM {build_unpivot_sql("upserted")} GROUP BY ALL HAVING count(*) > 1
"""

STREAM_WORD_COUNTS = WORD_COUNTS

STREAM_RECT_PRODUCT = MULTIPLY_RECTANGULAR

STREAM_JOB_PROGRESS = f"""
SELECT job_id, current_step, trunc(100 * current_step / nullif(total_steps, 0))::BIGINT AS percent,
       status_text, result_name, last_seq
FROM ({APPLY_JOB_PATCHES}) JOIN (SELECT job_id, max(seq) AS last_seq FROM job_patches GROUP BY job_id) USING (job_id)
"""

STREAM_JOB_ACTIVITY = """
WITH marked AS (
    SELECT *, epoch_us(patched_at) - lag(epoch_us(patched_at)) OVER (PARTITION BY job_id ORDER BY patched_at) AS pause
    FROM (SELECT DISTINCT * FROM job_patches WHERE patched_at IS NOT NULL)),
numbered AS (
    SELECT *, count(*) FILTER (pause > 300000000) OVER (PARTITION BY job_id ORDER BY patched_at) AS stretch FROM marked)
SELECT job_id, min(patched_at) AS first_at, max(patched_at) AS last_at, count(*) AS patches,
       max(current_step) AS max_step
FROM numbered GROUP BY job_id, stretch
"""

STREAM_DAILY_RUNS = """
SELECT epoch_ms(time_ms)::DATE AS run_day, n, nodes, count(*) AS runs, avg(elap_sec) AS mean_sec,
       max(elap_sec) AS max_sec
FROM run_log
WHERE n IS NOT NULL AND nodes IS NOT NULL AND isfinite(elap_sec)
  AND time_ms >= 0 AND time_ms <= epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
GROUP BY ALL
"""
