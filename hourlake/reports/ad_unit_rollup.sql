SELECT CASE grouping(topadunitid, adunitid) WHEN 0 THEN 'unit' WHEN 1 THEN 'top' ELSE 'total' END
           AS level,
       topadunitid, adunitid, count(*) AS requests,
       coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(money), 0) AS revenue,
       count(DISTINCT nullif(userid, '')) AS users
FROM typed_log
GROUP BY ROLLUP (topadunitid, adunitid)
