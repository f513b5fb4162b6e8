WITH outcomes AS (
    SELECT
        day,
        user_id,
        CASE
            WHEN id IS NULL AND text IS NULL AND user_id IS NULL THEN 'not_a_post'
            WHEN lang IS NULL OR NOT (lang LIKE 'nl%' OR lang LIKE '%en') THEN 'language'
            WHEN utc_offset IS NULL THEN 'no_offset'
            WHEN user_id IS NULL THEN 'no_user'
            WHEN time_window_count < 2 THEN 'few_buckets'
            WHEN id IS NULL THEN 'no_id'
            WHEN is_scored THEN 'scored'
            ELSE 'no_checked_word'
        END AS outcome
    FROM posts
    LEFT JOIN ({{user_window_coverage}}) USING (day, user_id)
    LEFT JOIN (SELECT DISTINCT day, tweet_id AS id, true AS is_scored FROM ({{score_posts}})) USING (day, id)
)
SELECT
    day, outcome, count(*) AS num_posts, count(DISTINCT user_id) AS num_users,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM outcomes
GROUP BY day, outcome
