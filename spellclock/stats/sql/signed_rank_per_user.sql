WITH comparisons AS (SELECT struct_pack(bucket_1, bucket_2) AS comparison FROM ({{bucket_pairs}})),
differences AS (
    SELECT struct_pack(bucket_1, bucket_2) AS comparison, round(avg(avg_1 - avg_2), 12) AS diff
    FROM ({{bucket_pair_differences}})
    GROUP BY bucket_1, bucket_2, user_id
)
SELECT * FROM ({{signed_rank_results}})
