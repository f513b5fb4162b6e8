WITH written AS ({{active_tokens}}),
habits AS (
    SELECT
        user_id, lang, tweet_word, correct_words,
        count(*) AS occurrences,
        count(DISTINCT day) AS num_days,
        CAST(count(DISTINCT time_bucket) AS INTEGER) AS num_buckets
    FROM ({{mistake_occurrences}})
    GROUP BY user_id, lang, tweet_word, correct_words
    HAVING num_days >= 2 AND count(DISTINCT tweet_id) >= 2
)
SELECT
    * EXCLUDE (correct_words),
    (
        SELECT count(*) FROM written
        WHERE written.user_id = habits.user_id AND written.lang = habits.lang AND list_contains(correct_words, word)
    ) AS correct_uses
FROM habits
