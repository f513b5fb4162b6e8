WITH dictionary AS ({{build_dictionary}})
SELECT
    day, id AS tweet_id, user_id, lang, time_bucket, CAST(word_no AS INTEGER) AS word_no, word AS tweet_word,
    edit_distance, correct_words
FROM ({{checked_active_tokens}})
WHERE edit_distance > 0
