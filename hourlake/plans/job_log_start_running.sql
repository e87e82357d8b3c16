WITH contest AS (
    SELECT *,
           NOT bool_or(blocking) OVER same_hour AND processor_job_id =
               min(processor_job_id) FILTER (status = 'Started') OVER same_hour AS won,
           processor_job_id IS NOT NULL
               AND count(*) FILTER (status = 'Started') OVER same_run > 0
               AND count(*) FILTER (status = 'Running') OVER same_run = 0 AS may_lose
    FROM loads
    WINDOW same_hour AS (PARTITION BY data_date, data_hour),
           same_run AS (PARTITION BY data_date, data_hour, processor_job_id)
)
SELECT log_id, data_date, data_hour, row_count,
       CASE WHEN won THEN TIMESTAMP '2024-04-10 12:00:00'
            WHEN NOT may_lose THEN process_started_at END AS process_started_at,
       process_completed_at,
       CASE WHEN won OR NOT may_lose THEN processor_job_id END AS processor_job_id,
       CASE WHEN won THEN 'Running' WHEN NOT may_lose THEN status END AS status
FROM contest
