SELECT day, time_bucket, count(*) AS user_days, avg(avg_mistake_ratio) AS mean_of_means
FROM (SELECT unnest([day, 'all']) AS day, time_bucket, avg_mistake_ratio FROM ({{user_bucket_averages}}))
GROUP BY ALL
