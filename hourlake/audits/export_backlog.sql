SELECT data_date, data_hour,
       CASE WHEN bool_or(blocking) THEN 'blocked' WHEN bool_or(claimable) THEN 'due'
            WHEN bool_or(status = 'Started') THEN 'claimed' ELSE 'stranded' END AS state,
       count(*) FILTER (NOT done) AS open_loads,
       coalesce(sum(row_count) FILTER (NOT done), 0)::BIGINT AS open_rows,
       min(process_started_at) FILTER (blocking) AS blocked_since,
       bool_or(done) AS exported_before
FROM loads
GROUP BY data_date, data_hour
HAVING NOT bool_and(done)
