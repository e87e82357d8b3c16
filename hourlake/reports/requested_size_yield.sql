WITH sizes AS (
    SELECT adunitname, money, lower(trim(creativesizedelivered, ' ')) AS delivered,
           unnest(list_distinct(list_transform(requestedadunitsizes,
               lambda size: lower(trim(size, ' '))))) AS ad_size
    FROM typed_log
)
SELECT adunitname, ad_size, count(*) AS requests,
       count(*) FILTER (delivered = ad_size) AS delivered_requests,
       coalesce(sum(money) FILTER (delivered = ad_size), 0) AS revenue,
       delivered_requests / requests AS delivery_rate
FROM sizes
WHERE ad_size <> ''
GROUP BY adunitname, ad_size
