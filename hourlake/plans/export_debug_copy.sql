SELECT data_date AS "date", data_hour AS "hour", "time", keypart, raw_fields
FROM staged_log SEMI JOIN due_hours USING (data_date, data_hour)
WHERE data_date = DATE '2024-04-08' AND data_hour BETWEEN 20 AND 23
