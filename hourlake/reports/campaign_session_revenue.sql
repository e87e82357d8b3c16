WITH tagged AS (
    SELECT sess, timeusec2, money,
           nullif(lower(trim(utm_source[1], ' ')), '') AS source,
           nullif(lower(trim(utm_medium[1], ' ')), '') AS medium,
           nullif(lower(trim(utm_campaign[1], ' ')), '') AS campaign
    FROM typed_log WHERE sess <> ''
), arrivals AS (
    SELECT sess, source, medium, campaign FROM tagged WHERE source IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sess
        ORDER BY timeusec2 NULLS LAST, source, medium NULLS LAST, campaign NULLS LAST) = 1
)
SELECT arrivals.source, arrivals.medium, arrivals.campaign,
       count(DISTINCT sess) AS sessions, count(*) AS requests, coalesce(sum(money), 0) AS revenue,
       1000 * revenue / sessions AS session_rpm
FROM tagged LEFT JOIN arrivals USING (sess)
GROUP BY 1, 2, 3
