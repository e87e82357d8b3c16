SELECT data_date AS "date", data_hour AS "hour", keypart AS "KeyPart", timeusec2 AS "TimeUsec2",
       ctmap['topic'] AS topic, ctmap['kw'] AS kw, ctmap['attention'] AS attention
FROM typed_log
