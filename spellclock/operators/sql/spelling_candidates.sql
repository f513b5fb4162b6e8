WITH dictionary AS ({{build_dictionary}}), uses AS ({{post_tokens}})
SELECT lang, word AS tweet_word, correct_word, edit_distance
FROM ({{same_letter_pairs}})
WHERE length(word) >= 4 AND length_diff <= 1
