WITH last_day AS (SELECT * FROM posts WHERE day = (SELECT max(day) FROM posts)),
busier AS (
    SELECT * FROM last_day
    SEMI JOIN (SELECT * FROM ({{user_window_coverage}}) WHERE time_window_count >= 3) USING (day, user_id)
),
remaining AS (SELECT * FROM posts ANTI JOIN last_day USING (day) UNION ALL SELECT * FROM busier)
SELECT
    day,
    time_bucket,
    count(*) AS num_posts,
    count(DISTINCT user_id) AS num_users,
    min(time_window_count) AS min_window_count,
    avg(mistake_ratio) AS avg_mistake_ratio
FROM (WITH posts AS (SELECT * FROM remaining) SELECT * FROM ({{score_posts}}))
GROUP BY ALL
