WITH marked AS (
    SELECT *, processor_job_id IS NOT NULL AND bool_or(status IN ('Started', 'Running'))
                  OVER (PARTITION BY data_date, data_hour, processor_job_id) AS given_up
    FROM job_log
)
SELECT log_id, data_date, data_hour, row_count,
       if(given_up, NULL, process_started_at) AS process_started_at,
       process_completed_at,
       if(given_up, NULL, processor_job_id) AS processor_job_id,
       if(given_up, NULL, status) AS status
FROM marked
