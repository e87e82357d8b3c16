SELECT log_id, data_date, data_hour, row_count,
       if(claimable, TIMESTAMP '2024-04-10 12:00:00', process_started_at) AS process_started_at,
       process_completed_at,
       if(claimable, 'run_new', processor_job_id) AS processor_job_id,
       if(claimable, 'Started', status) AS status
FROM loads
