WITH dictionary AS ({{build_dictionary}}),
uses AS (
    SELECT lang, {{cleaned_text}} AS word, is_typo
    FROM (SELECT lang, word AS text, is_typo FROM word_reviews)
    WHERE lang IN ('en', 'nl') AND is_typo IS NOT NULL
),
totals AS (
    SELECT
        lang,
        CASE
            WHEN length(word) < 4 THEN 'too_short'
            WHEN edit_distance IS NULL THEN 'no_candidate'
            WHEN edit_distance = 0 THEN 'correct'
            ELSE 'distance_' || edit_distance
        END AS outcome,
        count(*) AS labels,
        count(*) FILTER (is_typo) AS typos
    FROM uses LEFT JOIN ({{closest_words}}) USING (lang, word)
    WHERE word <> ''
    GROUP BY ALL
)
SELECT *, typos / labels AS typo_share, typos / nullif(sum(typos) OVER (PARTITION BY lang), 0) AS share_of_typos
FROM totals
