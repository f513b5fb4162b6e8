WITH differences AS (
    SELECT struct_pack(bucket_1, bucket_2) AS comparison, diff
    FROM ({{bucket_pair_differences}})
    WHERE user_id NOT IN (SELECT user_id FROM ({{automated_accounts}}) WHERE is_automated)
),
comparisons AS (SELECT struct_pack(bucket_1, bucket_2) AS comparison FROM ({{bucket_pairs}}))
SELECT * FROM ({{signed_rank_results}})
