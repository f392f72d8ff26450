"""DuckDB reference SQL for the background job queries."""

from tallygrid.plans.profiles_sql import PROFILE_COLLECTION

TRACKED_PROFILE_JOB = f"""
SELECT 'job-' || number AS job_id, 100::BIGINT AS current_step, 'finished' AS status_text,
       'passenger-results-' || number || '/value-counts' AS result_name, field, val, count
FROM (SELECT *, unnest([1, 2]) AS number FROM ({PROFILE_COLLECTION}))
"""

APPLY_JOB_PATCHES = """
SELECT job_id, coalesce(arg_max(p.current_step, seq), r.current_step) AS current_step, total_steps,
       coalesce(arg_max(p.status_text, seq), r.status_text) AS status_text, start_time,
       arg_max(result_name, seq) AS result_name
FROM job_records r LEFT JOIN job_patches p USING (job_id)
GROUP BY job_id, r.current_step, total_steps, r.status_text, start_time
"""

JOB_STATUS_REPORT = f"""
WITH answers AS (
    SELECT job_id, coalesce(s.task_state, 'PENDING') AS task_state, r.* EXCLUDE (job_id)
    FROM ({APPLY_JOB_PATCHES}) r LEFT JOIN job_states s USING (job_id) WHERE s.task_state IS DISTINCT FROM 'FAILURE'
    UNION ALL SELECT job_id, task_state, 1, 1, error_text, NULL, NULL FROM job_states WHERE task_state = 'FAILURE')
SELECT *, trunc(100 * current_step / nullif(total_steps, 0))::BIGINT AS percent,
       task_state NOT IN ('PENDING', 'PROGRESS') AS done, IF(done, coalesce(result_name, status_text), NULL) AS outcome
FROM answers
"""

JOB_TIMINGS = """
SELECT job_id, count(DISTINCT seq) AS patches, min(patched_at) AS first_at,
       min(patched_at) FILTER (result_name IS NOT NULL) AS finished_at,
       (epoch_us(first_at) - epoch_us(start_time)) / 1e6 AS wait_sec,
       (epoch_us(finished_at) - epoch_us(first_at)) / 1e6 AS run_sec
FROM job_records LEFT JOIN job_patches USING (job_id) GROUP BY job_id, start_time
"""

JOB_ANOMALIES = """
WITH ids AS (SELECT job_id FROM job_records UNION SELECT job_id FROM job_patches UNION SELECT job_id FROM job_states),
results AS (SELECT job_id FROM job_patches WHERE result_name IS NOT NULL),
times AS (SELECT job_id, start_time AS seen FROM job_records UNION ALL SELECT job_id, patched_at FROM job_patches)
SELECT job_id, 'no_record' AS problem FROM ids ANTI JOIN job_records USING (job_id)
UNION SELECT job_id, 'silent_failure' FROM job_states ANTI JOIN results USING (job_id) WHERE task_state = 'SUCCESS'
UNION SELECT job_id, 'early_patch' FROM job_patches JOIN job_records USING (job_id) WHERE patched_at < start_time
UNION (SELECT job_id, 'went_back' FROM job_patches WHERE current_step IS NOT NULL
       QUALIFY current_step < lag(current_step) OVER (PARTITION BY job_id ORDER BY seq))
UNION SELECT job_id, 'stalled' FROM times ANTI JOIN results USING (job_id) LEFT JOIN job_states USING (job_id)
WHERE coalesce(task_state, 'PENDING') IN ('PENDING', 'PROGRESS')
GROUP BY job_id HAVING epoch_us(max(seen)) < (SELECT epoch_us(max(patched_at)) FROM job_patches) - 3600000000
"""

RESULT_SET_CATALOG = """
SELECT *, result_no - coalesce(lag(result_no) OVER (ORDER BY result_no), 0) - 1 AS gap_before,
       max(result_no) OVER () + 1 AS next_free
FROM (SELECT regexp_extract(result_name, '[0-9]+')::BIGINT AS result_no, count(DISTINCT seq) AS claims,
             arg_max(job_id, seq) AS last_job_id
      FROM job_patches WHERE regexp_full_match(result_name, 'passenger-results-[1-9][0-9]{0,17}/value-counts')
      GROUP BY ALL)
"""
