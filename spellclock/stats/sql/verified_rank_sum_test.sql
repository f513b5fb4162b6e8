WITH users AS (
    SELECT time_bucket, user_id, round(avg(mistake_ratio), 12) AS mean, coalesce(bool_or(verified), false) AS verified
    FROM ({{score_posts}})
    GROUP BY time_bucket, user_id
),
ranked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY time_bucket, mean) AS ties,
        rank() OVER (PARTITION BY time_bucket ORDER BY mean) + (ties - 1) / 2 AS mean_rank
    FROM users
),
tested AS (
    SELECT
        time_bucket,
        count(*) FILTER (verified) AS a,
        count(*) FILTER (NOT verified) AS b,
        coalesce(sum(mean_rank) FILTER (verified), 0) - a * (a + 1) / 2 AS statistic,
        CASE WHEN a * b > 0 AND min(mean) < max(mean) THEN
            (statistic - a * b / 2) / sqrt(a * b * (a + b + 1 - sum(ties * ties - 1) / ((a + b) * (a + b - 1))) / 12)
        END AS z
    FROM ranked
    GROUP BY time_bucket
)
SELECT
    time_bucket, a AS n_verified, b AS n_other, statistic, z,
    CASE WHEN z < 0 THEN {{normal_tail}} ELSE 1 - {{normal_tail}} END AS p_value
FROM tested
