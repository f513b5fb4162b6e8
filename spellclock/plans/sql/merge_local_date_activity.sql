SELECT
    user_id,
    CAST(ts AS DATE) AS local_date,
    count(*) AS num_posts,
    CAST(count(DISTINCT time_bucket) AS INTEGER) AS time_window_count,
    count(DISTINCT day) AS archive_days
FROM ({{timed_posts}})
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
