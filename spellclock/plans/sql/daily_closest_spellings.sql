WITH dictionary AS ({{build_dictionary}})
SELECT DISTINCT day, lang, word AS tweet_word, correct_words, edit_distance FROM ({{checked_active_tokens}})
