WITH earlier AS (WITH dictionary AS ({{build_dictionary}}) SELECT * FROM ({{pooled_word_counts}})),
later AS (WITH dictionary AS ({{merge_wordlist_edits}}) SELECT * FROM ({{pooled_word_counts}}))
SELECT
    day,
    id AS tweet_id,
    coalesce(earlier.num_words, 0) AS old_words,
    coalesce(earlier.num_mistakes, 0) AS old_mistakes,
    coalesce(later.num_words, 0) AS new_words,
    coalesce(later.num_mistakes, 0) AS new_mistakes
FROM earlier FULL JOIN later USING (day, id)
WHERE old_words <> new_words OR old_mistakes <> new_mistakes
