SELECT
    day, id, user_id, ts, hour, minute, second,
    hour < 6 AS night,
    hour BETWEEN 6 AND 11 AS morning,
    hour BETWEEN 12 AND 17 AS afternoon,
    hour >= 18 AS evening,
    time_bucket
FROM ({{timed_posts}})
