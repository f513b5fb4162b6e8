SELECT
    lang, word, edit_distance, coalesce(correct_words, []) AS correct_words,
    min(day) AS first_day, max(day) AS last_day, count(*) AS occurrences
FROM ({{judged_tokens}})
WHERE length(word) >= 4
GROUP BY ALL
