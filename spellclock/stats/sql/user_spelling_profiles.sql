WITH scored AS ({{score_posts}}),
overall AS (
    SELECT
        user_id, count(*) AS num_posts, count(DISTINCT day) AS num_days,
        round(avg(mistake_ratio), 12) AS avg_mistake_ratio
    FROM scored
    GROUP BY user_id
),
worst AS (
    SELECT user_id, time_bucket AS worst_bucket, round(avg(mistake_ratio), 12) AS worst_ratio
    FROM scored
    GROUP BY user_id, time_bucket
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id
        ORDER BY worst_ratio DESC, list_position(['morning', 'afternoon', 'evening', 'night'], time_bucket))
)
SELECT
    overall.*, (rank() OVER (ORDER BY avg_mistake_ratio) - 1) / count(*) OVER () AS share_better,
    worst_bucket, worst_ratio
FROM overall JOIN worst USING (user_id)
