WITH entries AS (
    SELECT unnest(map_keys(ctmap)) AS targeting_key, unnest(map_values(ctmap)) AS list
    FROM typed_log
)
SELECT targeting_key, targeting_value, count(*) AS estimated_rows
FROM (SELECT targeting_key, unnest(list_distinct(list)) AS targeting_value FROM entries)
GROUP BY targeting_key, targeting_value
HAVING 100 * count(*) >= (SELECT count(*) FROM ad_log)
