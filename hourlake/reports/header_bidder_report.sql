WITH requests AS (
    SELECT row_number() OVER () AS row_id, data_date, hb_bidder, hb_pb FROM typed_log
), bids AS (
    SELECT row_id, data_date, bidder, place,
           if(regexp_full_match(hb_pb[place], '[0-9]+([.][0-9]+)?'),
              TRY_CAST(hb_pb[place] AS DOUBLE), NULL) AS price
    FROM (SELECT *, unnest(hb_bidder) AS bidder, generate_subscripts(hb_bidder, 1) AS place
          FROM requests)
    WHERE bidder IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY price DESC NULLS LAST, place) AS rank
    FROM bids
)
SELECT data_date, bidder, count(*) AS bids, count(price) AS priced_bids,
       count(price) FILTER (rank = 1) AS top_bids, avg(price) AS mean_price, max(price) AS max_price
FROM ranked
GROUP BY data_date, bidder
