WITH dictionary AS ({{build_dictionary}}),
firsts AS (
    SELECT * FROM ({{timed_posts}})
    WHERE id IS NOT NULL AND text IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL AND lang IN ('en', 'nl')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY day, id ORDER BY received_at, text, lang, user_id, timestamp_ms, utc_offset)
),
active AS (
    SELECT *, CAST(count(DISTINCT time_bucket) OVER (PARTITION BY day, user_id) AS INTEGER) AS time_window_count
    FROM firsts
    QUALIFY time_window_count >= 3
),
uses AS (
    WITH posts AS (SELECT * FROM active)
    SELECT *, unnest({{text_tokens}}) AS word FROM ({{posts_cleaned_by_word}})
)
SELECT
    day, id AS tweet_id, user_id, lang, time_bucket, time_window_count,
    count(*) AS num_words,
    count(*) FILTER (edit_distance > 0) AS num_mistakes,
    num_mistakes / num_words AS mistake_ratio
FROM uses JOIN ({{closest_words}}) USING (lang, word)
GROUP BY day, id, user_id, lang, time_bucket, time_window_count
