WITH staged AS (
    SELECT data_date, data_hour, job_run_id, raw_fields, count(*) AS b
    FROM staged_slices SEMI JOIN last_runs USING (data_date, data_hour, job_run_id)
    GROUP BY ALL
), source AS (
    SELECT data_date, data_hour, raw_fields, count(*) AS a FROM staged_log GROUP BY ALL
), hours AS (
    SELECT data_date, data_hour, max(job_run_id) AS job_run_id,
           sum(least(coalesce(a, 0), coalesce(b, 0)))::BIGINT AS same_rows,
           coalesce(sum(a), 0)::BIGINT AS a, sum(b)::BIGINT AS b
    FROM staged FULL JOIN source USING (data_date, data_hour, raw_fields)
    GROUP BY data_date, data_hour
)
SELECT data_date, data_hour, job_run_id, same_rows, a - same_rows AS source_only_rows,
       b - same_rows AS stage_only_rows, greatest(a, b) > same_rows AS stale
FROM hours
WHERE job_run_id IS NOT NULL
