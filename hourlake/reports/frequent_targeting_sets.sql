WITH RECURSIVE maps AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, count(*) OVER () AS n, ctmap
    FROM typed_log WHERE ctmap IS NOT NULL
), items AS MATERIALIZED (
    SELECT * FROM (
        SELECT DISTINCT row_id, n, key || '=' || unnest(list) AS item
        FROM (SELECT row_id, n, unnest(map_keys(ctmap)) AS key, unnest(map_values(ctmap)) AS list
              FROM maps))
    WHERE item IS NOT NULL
    QUALIFY 20 * count(*) OVER (PARTITION BY item) >= n
), holders (row_id, n, members) AS (
    SELECT row_id, n, [item] FROM items
    UNION ALL
    SELECT row_id, items.n, list_append(members, item)
    FROM holders JOIN items USING (row_id)
    WHERE item > members[-1]
    QUALIFY 20 * count(*) OVER (PARTITION BY members, item) >= items.n
)
SELECT array_to_string(members, ' & ') AS item_set, len(members)::INTEGER AS set_size,
       count(*) AS log_rows, count(*) / n AS support
FROM holders
GROUP BY members, n
