SELECT data_date, data_hour,
       count(*) FILTER (coalesce(status, '') NOT IN ('Started', 'Running', 'Done'))
           AS waiting_loads,
       count(*) FILTER (status = 'Started') AS started_loads,
       count(*) FILTER (status = 'Running') AS running_loads,
       count(*) FILTER (status = 'Done') AS done_loads,
       coalesce(sum(row_count) FILTER (status IS DISTINCT FROM 'Done'), 0)::BIGINT AS open_rows
FROM merged_log
GROUP BY data_date, data_hour
