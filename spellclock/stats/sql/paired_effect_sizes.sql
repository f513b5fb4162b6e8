WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY bucket_1, bucket_2, diff = 0 ORDER BY abs(diff))
            + (count(*) OVER (PARTITION BY bucket_1, bucket_2, abs(diff)) - 1) / 2 AS mean_rank
    FROM ({{bucket_pair_differences}})
)
SELECT
    bucket_1,
    bucket_2,
    count(*) AS n_rows,
    count(*) FILTER (diff < 0) AS n_lower,
    count(*) FILTER (diff > 0) AS n_higher,
    avg(diff) AS mean_diff,
    median(diff) AS median_diff,
    stddev_samp(diff) AS sd_diff,
    CASE WHEN min(diff) < max(diff) THEN mean_diff / sd_diff END AS cohens_d,
    sum(sign(diff) * mean_rank) / sum(mean_rank) FILTER (diff <> 0) AS rank_biserial
FROM ranked
GROUP BY bucket_1, bucket_2
