WITH counts AS (
    SELECT data_date, field, count(*) FILTER (raw_text IS NULL) AS null_values,
           count(*) FILTER (readable) AS typed_values,
           count(raw_text) FILTER (NOT readable) AS lost_values
    FROM field_values GROUP BY ALL
), commonest AS (
    SELECT data_date, field, raw_text AS commonest_lost_text
    FROM field_values WHERE raw_text IS NOT NULL AND NOT readable
    GROUP BY data_date, field, raw_text
    QUALIFY row_number() OVER (PARTITION BY data_date, field ORDER BY count(*) DESC, raw_text) = 1
)
SELECT counts.*, lost_values / nullif(lost_values + typed_values, 0) AS loss_rate,
       commonest_lost_text
FROM counts LEFT JOIN commonest USING (data_date, field)
