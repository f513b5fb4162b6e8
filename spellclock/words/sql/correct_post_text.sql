WITH words AS ({{judged_words}}),
replacements AS (
    SELECT lang, word, first(meant ORDER BY coalesce(uses, 0) DESC, meant) AS replacement
    FROM (SELECT lang, word, unnest(correct_words) AS meant FROM words WHERE edit_distance > 0)
    LEFT JOIN (SELECT lang, word AS meant, occurrences AS uses FROM words) USING (lang, meant)
    GROUP BY lang, word
),
cleaned AS (SELECT day, id, lang, {{cleaned_text}} AS clean_text FROM posts WHERE lang IN ('en', 'nl')),
placed AS (
    SELECT *, unnest({{text_tokens}}) AS word, generate_subscripts({{text_tokens}}, 1) AS place
    FROM (SELECT DISTINCT lang, clean_text FROM cleaned)
),
rewritten AS (
    SELECT
        lang,
        clean_text,
        string_agg(coalesce(replacement, word), ' ' ORDER BY place) AS text,
        count(replacement) AS fixes
    FROM placed LEFT JOIN replacements USING (lang, word)
    GROUP BY lang, clean_text
)
SELECT
    day, id, lang,
    CASE WHEN clean_text IS NOT NULL THEN coalesce(text, '') END AS corrected_text,
    CAST(coalesce(fixes, 0) AS INTEGER) AS num_replaced
FROM cleaned LEFT JOIN rewritten USING (lang, clean_text)
