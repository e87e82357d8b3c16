WITH marked AS (
    SELECT *, processor_job_id IS NOT NULL AND bool_or(status = 'Running')
                  OVER (PARTITION BY data_date, data_hour, processor_job_id) AS succeeded
    FROM job_log
)
SELECT log_id, data_date, data_hour, row_count, process_started_at,
       if(succeeded, TIMESTAMP '2024-04-10 12:00:00', process_completed_at) AS process_completed_at,
       processor_job_id,
       if(succeeded, 'Done', status) AS status
FROM marked
