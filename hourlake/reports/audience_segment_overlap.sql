WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY segment) AS users
    FROM (SELECT DISTINCT userid, unnest(audiencesegmentids) AS segment
          FROM typed_log WHERE userid <> '')
)
SELECT a.segment AS segment_a, b.segment AS segment_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS jaccard
FROM members AS a JOIN members AS b ON a.userid = b.userid AND a.segment < b.segment
GROUP BY 1, 2, 3, 4
