WITH exports AS (
    SELECT data_date, data_hour, max(process_started_at) AS exported_at
    FROM job_log WHERE status = 'Done' GROUP BY ALL
), hours AS (
    SELECT data_date, data_hour, count(*) AS source_rows,
           count(*) FILTER ("time" IS NULL) AS untimed_rows,
           count(*) FILTER (date_trunc('hour', "time") <> data_date + INTERVAL (data_hour) HOUR)
               AS misfiled_rows,
           count(*) FILTER (exported_at IS NULL OR loaded_at > exported_at) AS unexported_rows,
           list_sort(list(floor((epoch_us(loaded_at) - epoch_us("time")) / 1e6)::BIGINT)
               FILTER ("time" IS NOT NULL)) AS delays
    FROM ad_log LEFT JOIN exports USING (data_date, data_hour)
    GROUP BY data_date, data_hour
)
SELECT * EXCLUDE (delays),
       delays[(len(delays) + 1) // 2] AS median_delay_seconds,
       delays[(95 * len(delays) + 99) // 100] AS p95_delay_seconds
FROM hours
