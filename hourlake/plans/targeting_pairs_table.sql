WITH entries AS (
    SELECT data_date, data_hour, keypart, timeusec2,
           unnest(if(cardinality(ctmap) > 0, map_entries(ctmap), [NULL])) AS entry
    FROM typed_log
)
SELECT data_date, data_hour, keypart, timeusec2, entry.key AS targeting_key,
       unnest(if(len(entry.value) > 0, range(len(entry.value)), [NULL]))::INTEGER AS value_index,
       unnest(entry.value) AS targeting_value
FROM entries
