WITH judged AS (
    SELECT
        time_bucket,
        has_mistake,
        EXISTS (SELECT 1 FROM delete_notices AS n WHERE n.post_id = p.tweet_id AND n.user_id = p.user_id) AS is_deleted
    FROM (
        SELECT tweet_id, user_id, time_bucket, bool_or(num_mistakes > 0) AS has_mistake
        FROM ({{score_posts}})
        GROUP BY ALL
    ) AS p
)
SELECT
    time_bucket,
    has_mistake,
    count(*) AS num_posts,
    count(*) FILTER (is_deleted) AS num_deleted,
    num_deleted / num_posts AS deleted_share
FROM judged
GROUP BY time_bucket, has_mistake
