SELECT data_date, data_hour, count(*) AS lake_rows,
       coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(money), 0) AS revenue,
       coalesce(sum(cardinality(ctmap)), 0)::BIGINT AS map_keys,
       sum(len(flatten(list_fields)))::BIGINT AS list_elements,
       min("time") AS first_time, max("time") AS last_time
FROM typed_log
GROUP BY data_date, data_hour
