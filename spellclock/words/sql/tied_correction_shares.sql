WITH RECURSIVE words AS MATERIALIZED ({{judged_words}}),
options AS MATERIALIZED (
    SELECT *
    FROM (
        SELECT lang, word, occurrences, len(correct_words) AS ties, unnest(correct_words) AS correct_word
        FROM words
        WHERE edit_distance > 0
    )
    LEFT JOIN (SELECT lang, word AS correct_word, occurrences AS own FROM words) USING (lang, correct_word)
),
weights (step, lang, correct_word, weight) AS (
    SELECT DISTINCT 0, lang, correct_word, CAST(1 AS DOUBLE) FROM options
    UNION ALL
    SELECT step + 1, lang, correct_word, 1 + coalesce(max(own), 0) + sum(received)
    FROM (
        SELECT *, occurrences * weight / sum(weight) OVER (PARTITION BY lang, word) AS received
        FROM options JOIN weights USING (lang, correct_word)
        WHERE step < 10
    )
    GROUP BY step, lang, correct_word
)
SELECT lang, word AS tweet_word, correct_word, weight / sum(weight) OVER (PARTITION BY lang, word) AS share
FROM options JOIN weights USING (lang, correct_word)
WHERE step = 10 AND ties > 1
