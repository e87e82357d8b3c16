WITH whole AS (
    SELECT data_date, data_hour, job_run_id, count(*) AS n, sum(money) AS money
    FROM typed_stage GROUP BY ALL
), narrow AS (
    SELECT DISTINCT data_date, data_hour, job_run_id, true AS is_narrow FROM ad_stage_old
)
SELECT data_date, data_hour, job_run_id,
       CASE WHEN n > 0 THEN 'published' WHEN is_narrow THEN 'missing_fields'
            ELSE 'missing_slice' END AS outcome,
       coalesce(n, 0) AS lake_rows, coalesce(money, 0) AS revenue
FROM last_runs
LEFT JOIN whole USING (data_date, data_hour, job_run_id)
LEFT JOIN narrow USING (data_date, data_hour, job_run_id)
