WITH ranked AS (
    SELECT
        time_bucket,
        rank() OVER (PARTITION BY day, user_id ORDER BY round(avg_mistake_ratio, 12))
            + (count(*) OVER (PARTITION BY day, user_id, round(avg_mistake_ratio, 12)) - 1) / 2 AS mean_rank
    FROM ({{user_bucket_averages}})
    QUALIFY count(*) OVER (PARTITION BY day, user_id) = 4
),
sums AS (
    SELECT
        time_bucket, count(mean_rank) AS blocks, coalesce(sum(mean_rank), 0) AS rank_sum,
        sum(mean_rank * mean_rank) AS squares
    FROM (SELECT unnest(['morning', 'afternoon', 'evening', 'night']) AS time_bucket)
    LEFT JOIN ranked USING (time_bucket)
    GROUP BY time_bucket
),
tested AS (
    SELECT
        *, 3 * sum(pow(rank_sum - 2.5 * blocks, 2)) OVER () / nullif(sum(squares) OVER () - 25 * blocks, 0) AS statistic
    FROM sums
)
SELECT time_bucket, blocks, rank_sum, statistic, 2 * {{normal_tail}} + z * sqrt(2 / pi()) * exp(-z * z / 2) AS p_value
FROM (SELECT *, sqrt(statistic) AS z FROM tested)
