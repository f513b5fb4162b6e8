WITH averages AS ({{user_bucket_averages}})
SELECT
    bucket_1, bucket_2, day, user_id,
    one.avg_mistake_ratio AS avg_1,
    other.avg_mistake_ratio AS avg_2,
    round(avg_1 - avg_2, 12) + 0.0 AS diff
FROM averages AS one
JOIN averages AS other USING (day, user_id)
JOIN ({{bucket_pairs}}) ON one.time_bucket = bucket_1 AND other.time_bucket = bucket_2
