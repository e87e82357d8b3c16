WITH logged AS (
    SELECT data_date + INTERVAL (data_hour) HOUR AS start, bool_or(done) AS done,
           sum(row_count) AS row_count
    FROM loads GROUP BY 1
), calendar AS (
    SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 HOUR)) AS start FROM logged
), missing AS (
    SELECT *, start - INTERVAL (row_number() OVER (ORDER BY start)) HOUR AS stretch
    FROM calendar LEFT JOIN logged USING (start)
    WHERE done IS NOT TRUE
)
SELECT min(start) AS first_hour, max(start) AS last_hour, count(*) AS hours,
       count(*) FILTER (done IS NULL) AS silent_hours,
       coalesce(sum(row_count), 0)::BIGINT AS logged_rows
FROM missing
GROUP BY stretch
