WITH times AS (SELECT DISTINCT user_id, {{posting_millis}} AS millis FROM posts WHERE millis IS NOT NULL),
wakings AS (
    SELECT user_id, millis, millis AS woke FROM times
    QUALIFY coalesce(millis - lag(millis) OVER (PARTITION BY user_id ORDER BY millis) >= 5 * 3600000, true)
)
SELECT
    CAST(least((millis - woke) // 3600000, 18) AS INTEGER) AS hours_awake,
    count(*) AS num_posts,
    count(DISTINCT user_id) AS num_users,
    avg(mistake_ratio) AS avg_mistake_ratio
FROM (SELECT user_id, mistake_ratio, {{posting_millis}} AS millis FROM ({{score_posts}}))
ASOF JOIN wakings USING (user_id, millis)
GROUP BY ALL
