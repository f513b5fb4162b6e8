SELECT
    day,
    count(*) AS loaded_rows,
    count(id) AS post_rows,
    count(DISTINCT id) AS distinct_posts,
    count(DISTINCT user_id) AS distinct_users,
    CAST(coalesce(sum(length(text)), 0) AS BIGINT) AS text_chars
FROM ({{load_archive_posts}})
GROUP BY day
