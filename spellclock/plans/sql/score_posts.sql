WITH dictionary AS ({{build_dictionary}})
SELECT
    day, id AS tweet_id, text, lang, user_lang, user_id, username, verified, timestamp_ms, time_zone, utc_offset,
    ts, hour, minute, second, time_window_count, time_bucket,
    {{cleaned_text}} AS clean_text,
    num_words, num_mistakes, num_mistakes / num_words AS mistake_ratio
FROM ({{filter_active_posts}}) JOIN ({{pooled_word_counts}}) USING (day, id)
