SELECT
    day,
    time_bucket,
    count(*) - count(deleted) AS kept,
    count(deleted) AS removed,
    avg(mistake_ratio) FILTER (deleted IS NULL) AS avg_mistake_ratio
FROM ({{score_posts}})
LEFT JOIN (SELECT DISTINCT post_id AS tweet_id, user_id, true AS deleted FROM delete_notices) USING (tweet_id, user_id)
GROUP BY ALL
