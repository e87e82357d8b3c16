SELECT data_date AS "date", data_hour AS "hour", 'run_new' AS job_run_id,
       "time", keypart, raw_fields
FROM staged_log SEMI JOIN due_hours USING (data_date, data_hour)
