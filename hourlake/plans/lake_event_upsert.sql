SELECT keypart, timeusec2, data_date, data_hour, loaded_at, impressions, viewable, click, revenue
FROM typed_log
WHERE keypart <> '' AND timeusec2 IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY keypart, timeusec2
    ORDER BY loaded_at DESC, money DESC NULLS LAST, click DESC NULLS LAST,
             viewable DESC NULLS LAST, impressions DESC NULLS LAST,
             data_date DESC, data_hour DESC, revenue DESC NULLS LAST) = 1
