-- The posts with an offset, with their local time.
SELECT
    *,
    CAST(hour(ts) AS INTEGER) AS hour,
    CAST(minute(ts) AS INTEGER) AS minute,
    CAST(second(ts) AS INTEGER) AS second,
    CASE
        WHEN hour(ts) < 6 THEN 'night'
        WHEN hour(ts) < 12 THEN 'morning'
        WHEN hour(ts) < 18 THEN 'afternoon'
        ELSE 'evening'
    END AS time_bucket
FROM (
    SELECT *, epoch_ms({{posting_millis}} + CAST(utc_offset AS BIGINT) * 1000) AS ts
    FROM posts
    WHERE utc_offset IS NOT NULL
)
