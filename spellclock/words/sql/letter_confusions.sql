WITH letters AS (
    SELECT lang, word, unnest(string_split(correct_words[1], '')) AS intended, unnest(string_split(word, '')) AS typed
    FROM ({{judged_tokens}})
    WHERE edit_distance = 1 AND len(correct_words) = 1 AND length(correct_words[1]) = length(word)
)
SELECT
    lang, intended, typed, count(*) AS occurrences, count(DISTINCT word) AS distinct_words,
    count(*) / sum(count(*)) OVER (PARTITION BY lang, intended) AS share
FROM letters
WHERE intended <> typed
GROUP BY lang, intended, typed
