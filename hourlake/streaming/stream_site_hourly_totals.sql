SELECT siteid, date_trunc('hour', request_time) AS hour_start, count(*) AS requests,
       count(*) FILTER (loaded_at > date_trunc('hour', request_time) + INTERVAL 4 HOUR)
           AS late_requests,
       coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(money), 0) AS revenue
FROM typed_log
WHERE request_time IS NOT NULL
GROUP BY 1, 2
