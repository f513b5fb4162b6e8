WITH stated AS (
    SELECT time_zone, utc_offset, count(*) AS num_posts, count(DISTINCT user_id) AS num_users
    FROM posts
    WHERE utc_offset IS NOT NULL
    GROUP BY ALL
),
zones AS (
    SELECT time_zone, first(utc_offset ORDER BY num_users DESC, utc_offset) AS usual_offset
    FROM stated
    WHERE utc_offset BETWEEN -43200 AND 50400
    GROUP BY time_zone
)
SELECT
    *,
    CASE
        WHEN utc_offset NOT BETWEEN -43200 AND 50400 THEN 'impossible'
        WHEN abs(utc_offset - usual_offset) > 3600 THEN 'unlike_zone'
    END AS problem
FROM stated LEFT JOIN zones USING (time_zone)
WHERE problem IS NOT NULL
