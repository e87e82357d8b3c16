WITH exported AS (FROM source_hours SEMI JOIN due_hours USING (data_date, data_hour))
SELECT log_id, data_date, data_hour, row_count,
       if(claimable AND source_rows > 0, TIMESTAMP '2024-04-10 12:00:00', process_started_at)
           AS process_started_at,
       if(claimable AND source_rows > 0, TIMESTAMP '2024-04-10 12:00:00', process_completed_at)
           AS process_completed_at,
       if(claimable AND source_rows > 0, 'run_new', processor_job_id) AS processor_job_id,
       CASE WHEN NOT claimable THEN status WHEN source_rows > 0 THEN 'Done' END AS status,
       coalesce(source_rows, 0) AS lake_rows
FROM loads LEFT JOIN exported USING (data_date, data_hour)
