WITH posts AS ({{load_archive_posts}}),
scored AS ({{score_posts}}),
days AS (SELECT DISTINCT day FROM posts),
calls AS (
    SELECT CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS call_no, day, day AS last_day FROM days
    UNION ALL
    SELECT CAST(count(*) + 1 AS INTEGER), min(day), max(day) FROM days HAVING count(*) > 0
),
notices AS (
    SELECT
        day,
        TRY_CAST(record ->> '$.delete.status.id' AS BIGINT) AS tweet_id,
        TRY_CAST(record ->> '$.delete.status.user_id' AS BIGINT) AS user_id
    FROM ({{parsed_archive_lines}})
    WHERE in_archive_file
        AND json_type(record, '$.delete.status.id') LIKE '%BIGINT'
        AND json_type(record, '$.delete.status.user_id') LIKE '%BIGINT'
),
kept AS (
    SELECT call_no, scored.day, user_id, time_bucket, mistake_ratio
    FROM scored
    LEFT JOIN (SELECT tweet_id, user_id, min(day) AS withdrawn_on FROM notices GROUP BY ALL) USING (tweet_id, user_id)
    JOIN calls ON scored.day <= last_day
    WHERE withdrawn_on IS NULL OR withdrawn_on > last_day
),
averages AS (SELECT call_no, day, user_id, time_bucket, avg(mistake_ratio) AS ratio FROM kept GROUP BY ALL),
comparisons AS (SELECT struct_pack(call_no, bucket_1, bucket_2) AS comparison FROM calls, ({{bucket_pairs}})),
differences AS (
    SELECT struct_pack(call_no, bucket_1, bucket_2) AS comparison, round(one.ratio - other.ratio, 12) + 0.0 AS diff
    FROM averages AS one
    JOIN averages AS other USING (call_no, day, user_id)
    JOIN ({{bucket_pairs}}) ON one.time_bucket = bucket_1 AND other.time_bucket = bucket_2
)
SELECT call_no, day, bucket_1, bucket_2, coalesce(stored_posts, 0) AS stored_posts, n_rows, n, statistic, z, p_value
FROM ({{signed_rank_results}})
JOIN calls USING (call_no)
LEFT JOIN (SELECT call_no, count(*) AS stored_posts FROM kept GROUP BY call_no) USING (call_no)
