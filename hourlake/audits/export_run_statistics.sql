WITH exports AS (
    SELECT processor_job_id, data_date + INTERVAL (data_hour + 1) HOUR AS hour_end,
           min(process_started_at) AS began, max(process_completed_at) AS ended,
           sum(row_count) AS row_count
    FROM job_log
    WHERE status = 'Done' AND processor_job_id IS NOT NULL
      AND process_started_at IS NOT NULL AND process_completed_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT processor_job_id, count(*) AS hours, count(*) FILTER (place > 1) AS repeat_hours,
       coalesce(sum(row_count), 0)::BIGINT AS logged_rows,
       sum(epoch_us(ended) - epoch_us(began)) / 1e6 AS busy_seconds,
       max(epoch_us(ended) - epoch_us(hour_end)) / 1e6 AS max_lag_seconds
FROM (SELECT *, rank() OVER (PARTITION BY hour_end ORDER BY ended) AS place FROM exports)
GROUP BY processor_job_id
