SELECT
    lag(received_at) OVER (ORDER BY received_at) AS gap_start,
    received_at AS gap_end,
    (epoch_us(received_at) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
    count(*) AS rows_at_end
FROM posts
GROUP BY received_at
QUALIFY gap_end > gap_start + INTERVAL 10 MINUTE
