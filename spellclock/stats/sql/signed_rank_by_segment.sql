WITH members AS (
    SELECT *, unnest([
        CASE WHEN lang IN ('en', 'nl') THEN lang END,
        CASE WHEN verified THEN 'verified' ELSE 'unverified' END,
        CASE WHEN time_window_count >= 3 THEN 'three_buckets' END,
        CASE WHEN time_window_count >= 4 THEN 'four_buckets' END,
        CASE WHEN text IS NULL OR text NOT LIKE 'RT @%' THEN 'own_posts' END
    ]) AS segment
    FROM ({{score_posts}})
),
averages AS (SELECT segment, day, user_id, time_bucket, avg(mistake_ratio) AS mean FROM members GROUP BY ALL),
differences AS (
    SELECT struct_pack(segment, bucket_1, bucket_2) AS comparison, round(one.mean - other.mean, 12) AS diff
    FROM averages AS one
    JOIN averages AS other USING (segment, day, user_id)
    JOIN ({{bucket_pairs}}) ON one.time_bucket = bucket_1 AND other.time_bucket = bucket_2
),
comparisons AS (
    SELECT struct_pack(segment, bucket_1, bucket_2) AS comparison
    FROM (
        SELECT
            *, unnest(['en', 'nl', 'verified', 'unverified', 'three_buckets', 'four_buckets', 'own_posts']) AS segment
        FROM ({{bucket_pairs}})
    )
)
SELECT * FROM ({{signed_rank_results}})
