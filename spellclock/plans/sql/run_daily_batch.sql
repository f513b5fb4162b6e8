WITH posts AS ({{load_archive_posts}})
SELECT day, prefilter, coalesce(postfilter, 0) AS postfilter, coalesce(processed, 0) AS processed
FROM (SELECT day, count(*) AS prefilter FROM posts GROUP BY day)
LEFT JOIN (SELECT day, count(*) AS postfilter FROM ({{filter_active_posts}}) GROUP BY day) USING (day)
LEFT JOIN (SELECT day, count(*) AS processed FROM ({{score_posts}}) GROUP BY day) USING (day)
