WITH bursts AS (
    SELECT userid, timeusec2,
           count(*) OVER (PARTITION BY userid ORDER BY timeusec2::HUGEINT
                          RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS burst
    FROM (SELECT DISTINCT userid, keypart, timeusec2 FROM typed_log
          WHERE userid <> '' AND keypart <> '' AND timeusec2 IS NOT NULL)
)
SELECT userid, max(burst) AS peak_requests,
       first(timeusec2 ORDER BY burst DESC, timeusec2) AS peak_timeusec2,
       count(*) AS requests, count(*) FILTER (burst > 20) AS burst_requests
FROM bursts
GROUP BY userid
HAVING max(burst) > 20
