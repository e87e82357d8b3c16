SELECT siteid, data_date, count(*) AS requests,
       count(*) FILTER (lower(trim(isfilledrequest, ' ')) = 'true') AS filled_requests,
       count(DISTINCT nullif(pvk, '')) AS page_views,
       count(DISTINCT nullif(sess, '')) AS sessions,
       coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(click), 0)::BIGINT AS clicks,
       coalesce(sum(money), 0) AS revenue,
       filled_requests / requests AS fill_rate,
       1000 * coalesce(sum(money), 0) / nullif(sum(impressions), 0) AS ecpm,
       1000 * coalesce(sum(money), 0) / nullif(page_views, 0) AS page_rpm,
       coalesce(sum(viewable), 0) / nullif(sum(measurable), 0) AS viewability
FROM typed_log
GROUP BY siteid, data_date
