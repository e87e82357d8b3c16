WITH days AS MATERIALIZED (
    UNPIVOT (
        SELECT data_date, count(*) AS n,
               count(nullif(COLUMNS(* EXCLUDE (data_date, data_hour, loaded_at, "time")), ''))
        FROM ad_log GROUP BY data_date
    ) ON COLUMNS(* EXCLUDE (data_date, n)) INTO NAME field VALUE filled
), compared AS (
    SELECT today.data_date, today.field, today.n, today.filled,
           sum(past.n) AS past_n, sum(past.filled) AS past_filled
    FROM days today LEFT JOIN days past
      ON past.field = today.field AND today.data_date - past.data_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT data_date, field, filled / n AS filled_share, past_filled / past_n AS usual_share,
       abs(filled_share - usual_share)
           > greatest(0.05, 5 * sqrt(pooled * (1 - pooled) * (1 / n + 1 / past_n))) AS drifted
FROM (SELECT *, (filled + past_filled) / (n + past_n) AS pooled FROM compared)
