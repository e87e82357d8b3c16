SELECT data_date, data_hour, job_run_id,
       CASE WHEN ctmap_text IS NULL THEN 'absent' WHEN ctmap IS NULL THEN 'lost'
            WHEN cardinality(ctmap) = 0 THEN 'empty' ELSE 'parsed' END AS verdict,
       count(*) AS staged_rows,
       coalesce(sum(length(ctmap_text)), 0)::BIGINT AS text_chars,
       coalesce(sum(cardinality(ctmap)), 0)::BIGINT AS map_keys,
       coalesce(sum(len(flatten(map_values(ctmap)))), 0)::BIGINT AS map_values
FROM typed_stage
GROUP BY 1, 2, 3, 4
