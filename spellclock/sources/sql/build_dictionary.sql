WITH raw AS (
    SELECT 'en' AS lang, word AS text FROM english_words
    UNION ALL
    SELECT 'nl', word FROM dutch_words
)
SELECT lang, word, count(*) AS entries
FROM (SELECT lang, {{cleaned_text}} AS word FROM raw)
WHERE word <> ''
GROUP BY ALL
