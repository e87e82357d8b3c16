WITH steps AS (
    SELECT log_id, version,
           lag(version, 1, 0) OVER history AS previous_version,
           if(row_number() OVER history = 1, job_log.status, lag(feed.status) OVER history)
               AS from_status,
           feed.status AS to_status
    FROM (SELECT DISTINCT log_id, version, status FROM job_log_changes) AS feed
    LEFT JOIN job_log USING (log_id)
    WINDOW history AS (PARTITION BY log_id ORDER BY version)
)
SELECT *, if(version - 1 <> previous_version, 'version_gap', 'illegal_step') AS problem
FROM steps
WHERE version - 1 <> previous_version OR NOT coalesce(
    from_status IS NOT DISTINCT FROM to_status
    OR from_status IS NULL AND to_status = 'Started'
    OR from_status = 'Started' AND to_status = 'Running'
    OR from_status = 'Running' AND to_status = 'Done'
    OR from_status IN ('Started', 'Running') AND to_status IS NULL, false)
