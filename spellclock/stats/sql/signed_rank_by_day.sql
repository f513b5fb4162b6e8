WITH differences AS (
    SELECT struct_pack(day, bucket_1, bucket_2) AS comparison, diff FROM ({{bucket_pair_differences}})
),
comparisons AS (SELECT DISTINCT comparison FROM differences)
SELECT * FROM ({{signed_rank_results}})
