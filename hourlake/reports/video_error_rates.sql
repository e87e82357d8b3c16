WITH video AS (
    SELECT advertiserid, siteid, vasterrornames,
           count(*) OVER (PARTITION BY advertiserid) AS video_requests
    FROM typed_log WHERE videoposition > 0 AND advertiserid IS NOT NULL
)
SELECT advertiserid, error_name, count(*) AS error_requests, video_requests,
       count(*) / video_requests AS error_rate, count(DISTINCT nullif(siteid, '')) AS sites
FROM (SELECT *, unnest(list_distinct(vasterrornames)) AS error_name FROM video)
GROUP BY advertiserid, error_name, video_requests
