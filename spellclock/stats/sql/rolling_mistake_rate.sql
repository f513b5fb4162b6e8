WITH reached AS (
    SELECT 60 * hour + minute AS own_minute, mistake_ratio, unnest(range(-30, 31)) AS shift FROM ({{score_posts}})
)
SELECT
    minute_of_day,
    count(*) FILTER (shift = 0) AS num_posts,
    count(shift) AS nearby_posts,
    avg(mistake_ratio) AS smoothed_ratio
FROM (SELECT CAST(range AS INTEGER) AS minute_of_day FROM range(1440))
LEFT JOIN reached ON minute_of_day = (own_minute + shift + 1440) % 1440
GROUP BY minute_of_day
