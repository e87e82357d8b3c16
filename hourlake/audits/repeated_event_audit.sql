SELECT keypart, timeusec2, count(*) AS copies,
       count(DISTINCT (request_time, raw_fields)) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       min(money) AS min_revenue, max(money) AS max_revenue
FROM typed_log
WHERE keypart <> '' AND timeusec2 IS NOT NULL
GROUP BY keypart, timeusec2
HAVING count(*) > 1
