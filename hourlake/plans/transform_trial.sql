SELECT "time" AS "Time", keypart AS "KeyPart", ctmap, revenue,
       text_fields, bigint_fields, int_fields, list_fields
FROM typed_stage
WHERE data_date = DATE '2024-04-08' AND data_hour = 20
