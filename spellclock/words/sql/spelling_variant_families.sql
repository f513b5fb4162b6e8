WITH RECURSIVE slips AS MATERIALIZED (
    SELECT lang, word, unnest(correct_words) AS other FROM ({{judged_words}}) WHERE edit_distance = 1
),
links AS MATERIALIZED (
    SELECT lang, word, other, false AS is_listed FROM slips UNION ALL SELECT lang, other, word, true FROM slips
),
reached (lang, word, source) AS (
    SELECT lang, word, word FROM links
    UNION
    SELECT lang, other, source FROM reached JOIN links USING (lang, word) WHERE source < other
)
SELECT lang, word, family, count(*) OVER (PARTITION BY lang, family) AS family_size, is_listed
FROM (SELECT lang, word, min(source) AS family FROM reached GROUP BY ALL)
JOIN (SELECT DISTINCT lang, word, is_listed FROM links) USING (lang, word)
