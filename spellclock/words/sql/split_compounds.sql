WITH parts AS (SELECT lang, word AS part FROM ({{build_dictionary}}) WHERE length(word) >= 4),
splits AS (
    SELECT *, left(word, cut) AS left_word, substr(word, cut + 1) AS right_word
    FROM (SELECT *, unnest(range(1, length(word))) AS cut FROM ({{judged_words}}) WHERE NOT is_listed)
)
SELECT lang, word, left_word, right_word, edit_distance IS NOT NULL AS is_mistake, occurrences
FROM splits
SEMI JOIN (SELECT lang, part AS left_word FROM parts) USING (lang, left_word)
SEMI JOIN (SELECT lang, part AS right_word FROM parts) USING (lang, right_word)
QUALIFY cut = max(cut) OVER (PARTITION BY lang, word)
