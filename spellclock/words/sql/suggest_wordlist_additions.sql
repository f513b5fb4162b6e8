WITH usage AS (
    SELECT
        lang, word, is_listed, correct_words,
        count(*) AS occurrences, count(DISTINCT user_id) AS num_users, count(DISTINCT day) AS num_days
    FROM ({{judged_tokens}})
    WHERE text NOT LIKE 'RT @%'
    GROUP BY ALL
),
widespread AS (
    SELECT
        lang, word, occurrences, num_users, num_days,
        (
            SELECT coalesce(max(rival.occurrences), 0) FROM usage AS rival
            WHERE rival.lang = own.lang AND list_contains(own.correct_words, rival.word)
        ) AS rival_occurrences
    FROM usage AS own
    WHERE NOT is_listed AND regexp_full_match(word, '\p{L}{4,}') AND num_users >= 3 AND num_days >= 2
)
SELECT * FROM widespread WHERE occurrences > rival_occurrences
