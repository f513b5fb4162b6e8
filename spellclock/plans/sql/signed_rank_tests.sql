WITH comparisons AS (SELECT struct_pack(bucket_1, bucket_2) AS comparison FROM ({{bucket_pairs}})),
differences AS (SELECT struct_pack(bucket_1, bucket_2) AS comparison, diff FROM ({{bucket_pair_differences}}))
SELECT * FROM ({{signed_rank_results}})
