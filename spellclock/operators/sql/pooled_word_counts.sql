-- The checked words and the mistakes of each day and id under `dictionary`.
SELECT day, id, count(*) AS num_words, count(*) FILTER (edit_distance > 0) AS num_mistakes
FROM ({{checked_active_tokens}})
WHERE id IS NOT NULL
GROUP BY day, id
