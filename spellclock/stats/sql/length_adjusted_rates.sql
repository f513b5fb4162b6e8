WITH dictionary AS ({{build_dictionary}}),
rated AS (
    SELECT *, avg(CAST(edit_distance > 0 AS INTEGER)) OVER (PARTITION BY lang, length(word)) AS base_rate
    FROM ({{checked_active_tokens}})
    WHERE hour IS NOT NULL
)
SELECT
    time_bucket,
    count(*) AS num_words,
    count(*) FILTER (edit_distance > 0) AS num_mistakes,
    sum(base_rate) AS expected_mistakes,
    num_mistakes / nullif(expected_mistakes, 0) AS adjusted_ratio
FROM rated
GROUP BY time_bucket
