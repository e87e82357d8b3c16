WITH lists AS (
    SELECT ctmap, generate_subscripts(list_fields, 1) AS place, unnest(list_fields) AS in_column
    FROM typed_log WHERE ctmap IS NOT NULL
), sides AS (
    SELECT field, ctmap IS NOT NULL AS used, in_column, ctmap[field] AS in_map
    FROM list_names LEFT JOIN lists USING (place)
)
SELECT field,
       count(*) FILTER (used AND in_column IS NULL AND in_map IS NULL) AS both_null,
       count(in_column) FILTER (in_map IS NULL) AS column_only,
       count(in_map) FILTER (in_column IS NULL) AS map_only,
       count(in_map) FILTER (in_column IS NOT DISTINCT FROM in_map) AS equal_rows,
       count(in_map) FILTER (in_column IS NOT NULL AND in_column IS DISTINCT FROM in_map)
           AS different_rows
FROM sides
GROUP BY field
