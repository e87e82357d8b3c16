WITH figures AS (
    SELECT adunitname,
           if(regexp_full_match(refresh[1], '[0-9]{1,9}'), TRY_CAST(refresh[1] AS INTEGER), NULL)
               AS refresh_count,
           count(*) AS requests, coalesce(sum(impressions), 0)::BIGINT AS impressions,
           coalesce(sum(money), 0) AS revenue,
           1000 * coalesce(sum(money), 0) / nullif(sum(impressions), 0) AS ecpm,
           coalesce(sum(viewable), 0) / nullif(sum(measurable), 0) AS viewability
    FROM typed_log GROUP BY 1, 2
)
SELECT figures.*, figures.ecpm / nullif(first_load.ecpm, 0) AS ecpm_ratio
FROM figures
LEFT JOIN figures AS first_load
  ON first_load.adunitname IS NOT DISTINCT FROM figures.adunitname AND first_load.refresh_count = 0
