WITH mistakes AS (
    SELECT lang, word, count(DISTINCT user_id) AS num_users, count(*) AS occurrences, edit_distance, correct_words
    FROM ({{judged_tokens}})
    WHERE edit_distance > 0
    GROUP BY ALL
)
SELECT
    lang,
    CAST(row_number() OVER (PARTITION BY lang ORDER BY num_users DESC, occurrences DESC, word) AS INTEGER) AS place,
    * EXCLUDE (lang)
FROM mistakes
QUALIFY place <= 100
