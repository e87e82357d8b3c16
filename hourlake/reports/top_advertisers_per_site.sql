WITH totals AS (
    SELECT siteid, advertiserid, coalesce(sum(impressions), 0)::BIGINT AS impressions,
           coalesce(sum(money), 0) AS revenue
    FROM typed_log WHERE siteid <> '' AND advertiserid IS NOT NULL
    GROUP BY siteid, advertiserid
)
SELECT siteid,
       row_number() OVER (site ORDER BY round(revenue, 9) DESC, advertiserid)::INTEGER
           AS revenue_rank,
       advertiserid, impressions, revenue,
       revenue / nullif(sum(revenue) OVER site, 0) AS revenue_share
FROM totals
WINDOW site AS (PARTITION BY siteid)
QUALIFY revenue_rank <= 3
