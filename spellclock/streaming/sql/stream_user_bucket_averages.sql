SELECT * FROM ({{user_bucket_averages}})
