SELECT
    day, id, text, lang, user_lang, user_id, username, verified, timestamp_ms, time_zone, utc_offset,
    ts, hour, minute, second, time_window_count, time_bucket
FROM ({{eligible_posts}}) JOIN ({{user_window_coverage}}) USING (day, user_id)
WHERE time_window_count >= 2
