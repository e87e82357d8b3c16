SELECT data_date, data_hour, job_run_id,
       "time" AS "Time", keypart AS "KeyPart", ctmap, revenue,
       text_fields, bigint_fields, int_fields, list_fields
FROM typed_old_stage
