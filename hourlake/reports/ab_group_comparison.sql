WITH sessions AS (
    SELECT coalesce(sum(money), 0) AS revenue, list_distinct(flatten(list(abgroup))) AS labels
    FROM typed_log WHERE sess <> '' GROUP BY sess
), figures AS (
    SELECT ab_group, count(*) AS sessions, avg(revenue) AS mean_revenue,
           stddev_samp(revenue) AS stddev_revenue, var_samp(revenue) / count(*) AS squared_error
    FROM (SELECT revenue, unnest(labels) AS ab_group FROM sessions)
    GROUP BY ab_group
)
SELECT test.ab_group, test.sessions, test.mean_revenue, test.stddev_revenue,
       test.mean_revenue / nullif(control.mean_revenue, 0) - 1 AS lift,
       (test.mean_revenue - control.mean_revenue)
           / nullif(sqrt(test.squared_error + control.squared_error), 0) AS t_value
FROM figures AS test
LEFT JOIN figures AS control ON control.ab_group = 'control' AND test.ab_group <> 'control'
