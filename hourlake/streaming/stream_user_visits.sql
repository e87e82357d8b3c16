WITH requests AS (
    SELECT userid, request_time, pvk, money,
           request_time > lag(request_time) OVER (PARTITION BY userid ORDER BY request_time)
               + INTERVAL 30 MINUTE AS after_pause
    FROM typed_log WHERE userid <> '' AND request_time IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY userid ORDER BY request_time) AS visit
    FROM requests
)
SELECT userid, min(request_time) AS first_time, max(request_time) AS last_time,
       count(*) AS requests, count(DISTINCT nullif(pvk, '')) AS page_views,
       coalesce(sum(money), 0) AS revenue
FROM numbered
GROUP BY userid, visit
