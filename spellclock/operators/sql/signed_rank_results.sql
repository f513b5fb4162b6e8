-- The signed-rank test of `differences (comparison, diff)` for each row of `comparisons (comparison)`.
WITH RECURSIVE patterns (size, counts) AS (
    SELECT 0, CAST([1] AS DOUBLE[])
    UNION ALL
    SELECT size + 1, list_transform(
        range(1, len(counts) + size + 2),
        lambda i: coalesce(counts[i], 0) + CASE WHEN i > size + 1 THEN counts[i - size - 1] ELSE 0 END)
    FROM patterns
    WHERE size < 50
),
ranked AS (
    SELECT
        comparison,
        diff,
        count(*) OVER (PARTITION BY comparison, abs(diff)) AS ties,
        rank() OVER (PARTITION BY comparison, diff = 0 ORDER BY abs(diff)) + (ties - 1) / 2 AS mean_rank
    FROM differences
),
sums AS (
    SELECT
        comparison,
        count(diff) AS n_rows,
        count(*) FILTER (diff <> 0) AS n,
        coalesce(sum(mean_rank) FILTER (diff > 0), 0) AS statistic,
        sum(ties * ties - 1) FILTER (diff <> 0) AS tie_term
    FROM comparisons LEFT JOIN ranked USING (comparison)
    GROUP BY comparison
),
standardised AS (
    SELECT *, (statistic - n * (n + 1) / 4) / sqrt(n * (n + 1) * (2 * n + 1) / 24 - tie_term / 48) AS z FROM sums
)
SELECT
    unnest(comparison), n_rows, n, statistic, z,
    CASE
        WHEN n <= 50 AND n = n_rows AND tie_term = 0
            THEN list_sum(list_slice(counts, 1, CAST(statistic AS INTEGER) + 1)) / pow(2, n)
        WHEN z < 0 THEN {{normal_tail}}
        ELSE 1 - {{normal_tail}}
    END AS p_value
FROM standardised LEFT JOIN patterns ON n = size
