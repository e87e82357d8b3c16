SELECT processor_job_id, data_date, data_hour,
       row_number() OVER (PARTITION BY processor_job_id ORDER BY data_date, data_hour)::INTEGER
           AS work_order,
       count(*) AS loads,
       count(*) FILTER (status = 'Running') > 0 AS owned
FROM job_log
WHERE processor_job_id IS NOT NULL
GROUP BY processor_job_id, data_date, data_hour
