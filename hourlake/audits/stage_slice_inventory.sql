WITH slices AS (
    SELECT data_date, data_hour, job_run_id, count(*) AS staged_rows,
           count(*) FILTER (is_old) AS old_layout_rows
    FROM (SELECT data_date, data_hour, job_run_id, false AS is_old FROM ad_stage
          UNION ALL SELECT data_date, data_hour, job_run_id, true FROM ad_stage_old)
    GROUP BY ALL
), claims AS (
    SELECT data_date, data_hour, processor_job_id AS job_run_id, list(status) AS statuses
    FROM job_log GROUP BY ALL
)
SELECT data_date, data_hour, slices.job_run_id, staged_rows, old_layout_rows,
       CASE WHEN list_has_any(statuses, ['Started', 'Running']) THEN 'in_use'
            WHEN slices.job_run_id = last_runs.job_run_id THEN 'current'
            WHEN list_contains(statuses, 'Done') THEN 'superseded' ELSE 'orphan' END AS state
FROM slices
LEFT JOIN claims USING (data_date, data_hour, job_run_id)
LEFT JOIN last_runs USING (data_date, data_hour)
