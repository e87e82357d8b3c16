WITH lists AS (
    SELECT row_number() OVER () AS row_id, list_fields FROM typed_log
), elements AS (
    SELECT row_id, place, unnest(list) AS element
    FROM (SELECT row_id, generate_subscripts(list_fields, 1) AS place, unnest(list_fields) AS list
          FROM lists)
)
SELECT field, element, count(*) AS occurrences, count(DISTINCT row_id) AS log_rows
FROM elements JOIN list_names USING (place)
GROUP BY field, element
