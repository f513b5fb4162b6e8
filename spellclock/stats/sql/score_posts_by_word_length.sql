WITH dictionary AS ({{build_dictionary}}),
limited AS (
    SELECT *, edit_distance <= CASE WHEN length(word) <= 5 THEN 1 WHEN length(word) <= 8 THEN 2 ELSE 3 END AS counts
    FROM ({{checked_active_tokens}})
    WHERE id IS NOT NULL
)
SELECT
    day,
    id AS tweet_id,
    count(*) FILTER (counts) AS num_words,
    count(*) FILTER (counts AND edit_distance > 0) AS num_mistakes,
    num_mistakes / num_words AS mistake_ratio,
    count(*) - num_words AS dropped_words
FROM limited
GROUP BY day, id
HAVING num_words > 0
