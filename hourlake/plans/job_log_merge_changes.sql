SELECT log_id, data_date, data_hour, row_count, process_started_at, process_completed_at,
       processor_job_id, status, version
FROM merged_log
