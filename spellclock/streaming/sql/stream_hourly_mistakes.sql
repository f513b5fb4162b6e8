WITH post_counts AS (
    SELECT date_trunc('hour', epoch_ms({{posting_millis}})) AS hour_start, lang, count(*) AS num_posts
    FROM posts
    WHERE lang IN ('en', 'nl') AND hour_start IS NOT NULL
    GROUP BY ALL
),
word_counts AS (
    SELECT
        date_trunc('hour', epoch_ms({{posting_millis}})) AS hour_start, lang,
        count(edit_distance) AS words, count(*) FILTER (edit_distance > 0) AS mistakes
    FROM ({{judged_tokens}})
    GROUP BY ALL
)
SELECT
    hour_start, lang, num_posts, coalesce(words, 0) AS num_words, coalesce(mistakes, 0) AS num_mistakes,
    mistakes / nullif(words, 0) AS mistake_rate
FROM post_counts LEFT JOIN word_counts USING (hour_start, lang)
