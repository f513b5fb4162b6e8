WITH outcomes AS (
    SELECT
        lang,
        CAST(length(word) AS INTEGER) AS word_length,
        CASE
            WHEN length(word) < 4 THEN 'too_short'
            WHEN edit_distance IS NULL THEN 'no_candidate'
            WHEN edit_distance = 0 THEN 'correct'
            ELSE 'distance_' || edit_distance
        END AS outcome,
        count(*) AS occurrences,
        count(DISTINCT word) AS distinct_words
    FROM ({{judged_tokens}})
    GROUP BY ALL
)
SELECT *, occurrences / sum(occurrences) OVER (PARTITION BY lang, word_length) AS share FROM outcomes
