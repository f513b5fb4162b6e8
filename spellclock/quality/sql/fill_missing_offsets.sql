WITH donors AS (
    SELECT user_id, received_at, min(utc_offset) AS earlier FROM posts WHERE utc_offset IS NOT NULL GROUP BY ALL
),
first_donors AS (SELECT user_id, arg_min(earlier, received_at) AS later FROM donors GROUP BY ALL)
SELECT
    id, user_id, received_at,
    coalesce(earlier, later) AS filled_offset,
    CASE WHEN earlier IS NOT NULL THEN 'earlier' WHEN later IS NOT NULL THEN 'later' ELSE 'none' END AS origin
FROM (SELECT * FROM posts WHERE user_id IS NOT NULL AND utc_offset IS NULL)
ASOF LEFT JOIN donors USING (user_id, received_at)
LEFT JOIN first_donors USING (user_id)
