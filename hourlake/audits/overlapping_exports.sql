WITH attempts AS (
    SELECT data_date, data_hour, processor_job_id AS run, min(process_started_at) AS began,
           bool_or(status <> 'Started') AS ran, bool_or(blocking) AS unfinished,
           max(process_completed_at) AS ended
    FROM loads
    WHERE processor_job_id IS NOT NULL AND process_started_at IS NOT NULL
      AND (status = 'Started' OR blocking OR done AND process_completed_at IS NOT NULL)
    GROUP BY ALL
)
SELECT data_date, data_hour, later.run AS processor_job_id, later.began, later.ran,
       earlier.run AS other_run
FROM attempts later JOIN attempts earlier USING (data_date, data_hour)
WHERE earlier.ran AND (earlier.began, earlier.run) < (later.began, later.run)
  AND (earlier.unfinished OR earlier.ended > later.began)
QUALIFY row_number() OVER (
    PARTITION BY data_date, data_hour, later.run
    ORDER BY earlier.unfinished DESC, earlier.ended DESC NULLS LAST, earlier.run DESC) = 1
