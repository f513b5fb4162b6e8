WITH averages AS (SELECT day, user_id, hour, avg(mistake_ratio) AS mean FROM ({{score_posts}}) GROUP BY ALL),
differences AS (
    SELECT struct_pack(hour_1 := one.hour, hour_2 := other.hour) AS comparison, round(one.mean - other.mean, 12) AS diff
    FROM averages AS one JOIN averages AS other USING (day, user_id)
    WHERE one.hour < other.hour
),
comparisons AS (SELECT DISTINCT comparison FROM differences WHERE diff <> 0),
tested AS (SELECT * REPLACE (2 * {{normal_tail}} AS p_value) FROM ({{signed_rank_results}})),
numbered AS (SELECT *, row_number() OVER (ORDER BY p_value DESC) AS remaining FROM tested)
SELECT * EXCLUDE (remaining), least(1, max(remaining * p_value) OVER (ORDER BY remaining DESC)) AS p_holm
FROM numbered
