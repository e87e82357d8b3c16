SELECT DISTINCT ON (request_time, raw_fields)
       request_time AS "time", keypart, timeusec2, siteid, viewable, click, revenue
FROM typed_log
