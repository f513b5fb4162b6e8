WITH swept AS (
    SELECT
        day, lang, text, len({{text_tokens}}) AS by_default,
        CASE
            WHEN text LIKE 'RT @%' THEN 'repost'
            WHEN regexp_matches(text, '[#@]') THEN 'tagged'
            ELSE 'plain'
        END AS kind
    FROM (SELECT *, {{cleaned_text}} AS clean_text FROM posts WHERE text IS NOT NULL AND lang IN ('en', 'nl'))
),
counted AS (
    WITH posts AS (SELECT * FROM swept)
    SELECT *, len({{text_tokens}}) AS by_word FROM ({{posts_cleaned_by_word}})
)
SELECT
    day, lang, kind,
    count(*) AS num_posts,
    CAST(sum(by_default) AS BIGINT) AS default_tokens,
    CAST(sum(by_word) AS BIGINT) AS by_word_tokens,
    count(*) FILTER (by_default < by_word) AS posts_with_fewer,
    count(*) FILTER (by_default > by_word) AS posts_with_more
FROM counted
GROUP BY ALL
