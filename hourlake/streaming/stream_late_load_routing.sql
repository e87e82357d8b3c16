WITH arrivals AS (
    SELECT data_date, data_hour, count(*) AS n,
           loaded_at > data_date + INTERVAL (data_hour + 4) HOUR AS late
    FROM ad_log GROUP BY data_date, data_hour, loaded_at
)
SELECT data_date, data_hour,
       sum(if(late, 0, n))::BIGINT AS lake_rows, sum(if(late, n, 0))::BIGINT AS late_rows,
       count(*) FILTER (late) AS late_loads, bool_or(late AND n > 10) AS needs_export
FROM arrivals
GROUP BY data_date, data_hour
