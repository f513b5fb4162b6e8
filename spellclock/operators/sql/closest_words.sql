-- The checked words of `uses`, with their distance from `dictionary` and their closest words.
SELECT lang, word, edit_distance, list(correct_word ORDER BY correct_word) AS correct_words
FROM ({{same_letter_pairs}})
WHERE length(word) >= 4 AND length_diff <= 1
GROUP BY lang, word, edit_distance
QUALIFY edit_distance = min(edit_distance) OVER (PARTITION BY lang, word)
