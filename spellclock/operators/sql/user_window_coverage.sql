SELECT
    day,
    user_id,
    count(*) AS num_posts,
    coalesce(bool_or(hour < 6), false) AS night,
    coalesce(bool_or(hour BETWEEN 6 AND 11), false) AS morning,
    coalesce(bool_or(hour BETWEEN 12 AND 17), false) AS afternoon,
    coalesce(bool_or(hour >= 18), false) AS evening,
    CAST(count(DISTINCT hour // 6) AS INTEGER) AS time_window_count
FROM ({{eligible_posts}})
GROUP BY day, user_id
