SELECT day, user_id, time_bucket, count(*) AS num_posts, avg(mistake_ratio) AS avg_mistake_ratio
FROM ({{score_posts}})
GROUP BY ALL
