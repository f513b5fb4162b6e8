SELECT
    lang,
    meant AS word,
    count(*) FILTER (edit_distance = 0) AS correct_uses,
    coalesce(sum(1 / len(correct_words)) FILTER (edit_distance > 0), 0) AS mistaken_uses,
    count(DISTINCT written) FILTER (edit_distance > 0) AS variants,
    mistaken_uses / (correct_uses + mistaken_uses) AS error_share
FROM (
    SELECT lang, word AS written, edit_distance, correct_words, unnest(correct_words) AS meant
    FROM ({{judged_tokens}})
)
GROUP BY lang, meant
