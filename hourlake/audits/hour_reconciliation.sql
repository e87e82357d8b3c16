WITH slices AS (
    SELECT data_date, data_hour, job_run_id, count(*) AS staged_rows,
           count(*) FILTER (is_old) AS old_layout_rows
    FROM (SELECT data_date, data_hour, job_run_id, false AS is_old FROM ad_stage
          UNION ALL SELECT data_date, data_hour, job_run_id, true FROM ad_stage_old)
    GROUP BY ALL
), hours AS (
    SELECT data_date, data_hour, coalesce(sum(logged), 0)::BIGINT AS logged_rows,
           sum(loaded)::BIGINT AS source_rows
    FROM (SELECT data_date, data_hour, row_count AS logged, 0 AS loaded FROM job_log
          UNION ALL SELECT data_date, data_hour, 0, 1 FROM ad_log)
    GROUP BY ALL
)
SELECT data_date, data_hour, logged_rows, source_rows, staged_rows AS exported_rows,
       logged_rows - source_rows AS load_gap, source_rows - staged_rows AS export_gap
FROM hours
LEFT JOIN last_runs USING (data_date, data_hour)
LEFT JOIN slices USING (data_date, data_hour, job_run_id)
