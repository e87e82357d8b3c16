WITH RECURSIVE links AS (
    SELECT DISTINCT userid, nullif(publisherprovidedid, '') AS account
    FROM ad_log WHERE userid <> ''
), spokes AS (
    SELECT userid AS a, min(userid) OVER (PARTITION BY account) AS b
    FROM links WHERE account IS NOT NULL
), edges AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached (userid, origin) AS (
    SELECT DISTINCT userid, userid FROM links
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = userid WHERE origin < b
), members AS (
    SELECT userid, min(origin) AS cluster_id FROM reached GROUP BY userid
), clusters AS (
    SELECT cluster_id, count(DISTINCT userid) AS cluster_users,
           count(DISTINCT account) AS cluster_accounts
    FROM members JOIN links USING (userid) GROUP BY cluster_id
)
SELECT userid, cluster_id, cluster_users, cluster_accounts
FROM members JOIN clusters USING (cluster_id)
