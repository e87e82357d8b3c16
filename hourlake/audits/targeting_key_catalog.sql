WITH entries AS (
    SELECT data_date, unnest(map_keys(ctmap)) AS targeting_key, unnest(map_values(ctmap)) AS list
    FROM typed_log
), presence AS (
    SELECT targeting_key, count(*) AS log_rows, min(data_date) AS first_date,
           max(data_date) AS last_date
    FROM entries GROUP BY ALL
), counts AS (
    SELECT targeting_key, value, count(*) AS n
    FROM (SELECT targeting_key, unnest(list) AS value FROM entries)
    WHERE value IS NOT NULL GROUP BY ALL
)
SELECT targeting_key, log_rows, first_date, last_date, count(value) AS distinct_values,
       first(value ORDER BY n DESC, value) AS top_value,
       targeting_key IN (SELECT field FROM list_names) AS has_column
FROM presence LEFT JOIN counts USING (targeting_key)
GROUP BY targeting_key, log_rows, first_date, last_date
