SELECT
    coalesce(day, 'all') AS day,
    coalesce(lang, 'all') AS lang,
    coalesce(time_bucket, 'all') AS time_bucket,
    coalesce(account, 'all') AS account,
    count(*) AS num_posts,
    count(DISTINCT user_id) AS num_users,
    CAST(sum(num_words) AS BIGINT) AS total_words,
    CAST(sum(num_mistakes) AS BIGINT) AS total_mistakes,
    avg(mistake_ratio) AS avg_mistake_ratio
FROM (
    SELECT *, CASE verified WHEN true THEN 'verified' WHEN false THEN 'unverified' ELSE 'unknown' END AS account
    FROM ({{score_posts}})
) AS scored
GROUP BY CUBE (scored.day, scored.lang, scored.time_bucket, scored.account)
HAVING num_posts > 0
