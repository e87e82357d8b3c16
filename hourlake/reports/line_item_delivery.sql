WITH days AS (
    SELECT lineitemid, data_date,
           first(lineitemname ORDER BY timeusec2 DESC NULLS LAST, lineitemname DESC)
               FILTER (lineitemname <> '') AS lineitemname,
           coalesce(sum(impressions), 0)::BIGINT AS impressions,
           coalesce(sum(click), 0)::BIGINT AS clicks,
           coalesce(sum(money), 0) AS revenue
    FROM typed_log WHERE lineitemid IS NOT NULL
    GROUP BY lineitemid, data_date
)
SELECT *, (sum(impressions) OVER to_date)::BIGINT AS impressions_to_date,
       sum(revenue) OVER to_date AS revenue_to_date
FROM days
WINDOW to_date AS (PARTITION BY lineitemid ORDER BY data_date)
