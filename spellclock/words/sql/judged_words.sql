SELECT lang, word, is_listed, edit_distance, correct_words, count(*) AS occurrences
FROM ({{judged_tokens}})
GROUP BY ALL
