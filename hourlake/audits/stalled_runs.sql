WITH holdings AS (
    SELECT processor_job_id, data_date, data_hour,
           bool_or(status IN ('Started', 'Running')) AS held, bool_or(blocking) AS blocked,
           greatest(max(process_started_at), max(process_completed_at)) AS last_activity
    FROM loads WHERE processor_job_id IS NOT NULL GROUP BY ALL
), waiting AS (
    SELECT data_date, data_hour, count(*) AS n FROM loads WHERE claimable GROUP BY ALL
)
SELECT processor_job_id, count(*) FILTER (held) AS held_hours,
       count(*) FILTER (blocked) AS blocked_hours,
       coalesce(sum(n) FILTER (blocked), 0)::BIGINT AS waiting_loads,
       max(last_activity) AS last_activity
FROM holdings LEFT JOIN waiting USING (data_date, data_hour)
GROUP BY processor_job_id
HAVING held_hours > 0
   AND count(*) FILTER (holdings.last_activity >= TIMESTAMP '2024-04-10 06:00:00') = 0
