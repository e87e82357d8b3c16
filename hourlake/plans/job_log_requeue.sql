WITH settled AS (
    SELECT data_date, data_hour, max(process_started_at) FILTER (done) AS exported_at
    FROM loads GROUP BY ALL
    HAVING count(*) FILTER (claimable OR status IN ('Started', 'Running')) = 0
), outdated AS (
    SELECT DISTINCT data_date, data_hour,
           (data_date - DATE '1970-01-01') * 24 + data_hour + 134217728 AS id_block
    FROM settled JOIN ad_log USING (data_date, data_hour)
    WHERE loaded_at > exported_at
)
FROM job_log
UNION ALL BY NAME
SELECT id_block * 1048576 - 9223372036854775807 - 1 AS log_id, data_date, data_hour, 11 AS row_count
FROM outdated
