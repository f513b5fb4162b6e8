WITH combinations AS (
    SELECT DISTINCT user_id, id, text, timestamp_ms, epoch_ms({{posting_millis}}) AS posted
    FROM posts
    WHERE user_id IS NOT NULL AND text IS NOT NULL AND posted IS NOT NULL
),
with_hours AS (
    SELECT *, count(DISTINCT hour(posted)) OVER (PARTITION BY user_id, CAST(posted AS DATE)) AS daily_hours
    FROM combinations
)
SELECT
    user_id,
    count(*) AS num_posts,
    count(DISTINCT text) AS distinct_texts,
    CAST(max(daily_hours) AS INTEGER) AS max_daily_hours,
    2 * distinct_texts <= num_posts OR max_daily_hours >= 20 AS is_automated
FROM with_hours
GROUP BY user_id
HAVING num_posts >= 20
