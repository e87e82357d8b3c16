SELECT data_date, data_hour, keypart, timeusec2_text, field, kind, raw_text
FROM field_values
WHERE raw_text IS NOT NULL AND NOT readable
