WITH versions AS (
    SELECT data_date, impressions, money,
           (keypart <> '' AND timeusec2 IS NOT NULL) IS NOT TRUE OR row_number() OVER (
               PARTITION BY keypart, timeusec2
               ORDER BY loaded_at DESC, money DESC NULLS LAST, click DESC NULLS LAST,
                        viewable DESC NULLS LAST, impressions DESC NULLS LAST, data_date DESC
           ) = 1 AS counts
    FROM typed_log
)
SELECT data_date, count(*) AS loaded_rows,
       coalesce(sum(impressions), 0)::BIGINT AS loaded_impressions,
       coalesce(sum(money), 0) AS loaded_revenue,
       count(*) FILTER (counts) AS settled_rows,
       coalesce(sum(impressions) FILTER (counts), 0)::BIGINT AS settled_impressions,
       coalesce(sum(money) FILTER (counts), 0) AS settled_revenue,
       loaded_revenue / nullif(settled_revenue, 0) - 1 AS revenue_inflation
FROM versions
GROUP BY data_date
