SELECT
    lang, word, left(word, 1) AS first_char, CAST(length(word) AS INTEGER) AS word_length,
    count(*) AS occurrences, count(DISTINCT user_id) AS num_users
FROM ({{post_tokens}})
WHERE lang IS NOT NULL
GROUP BY ALL
