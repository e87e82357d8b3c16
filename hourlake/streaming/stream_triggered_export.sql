SELECT data_date, data_hour, count(*) AS trigger_loads,
       coalesce(max(source_rows), 0) AS lake_rows, coalesce(max(revenue), 0) AS revenue
FROM loads LEFT JOIN source_hours USING (data_date, data_hour)
WHERE claimable
GROUP BY data_date, data_hour
