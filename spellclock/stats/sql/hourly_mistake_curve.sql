WITH users AS (
    SELECT lang, hour, user_id, count(*) AS size, avg(mistake_ratio) AS mean
    FROM ({{score_posts}})
    WHERE hour IS NOT NULL
    GROUP BY ALL
)
SELECT
    lang, hour, CAST(sum(size) AS BIGINT) AS num_posts, count(*) AS num_users,
    sum(size * mean) / sum(size) AS post_mean,
    avg(mean) AS user_mean,
    round(stddev_samp(mean) / sqrt(count(*)), 12) AS std_error
FROM users
GROUP BY lang, hour
