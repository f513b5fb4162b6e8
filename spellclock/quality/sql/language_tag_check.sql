WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS post, lang AS tag, user_lang, {{cleaned_text}} AS clean_text
    FROM posts
    WHERE text IS NOT NULL
),
hits AS (
    SELECT post, count(*) FILTER (lang = 'en') AS english, count(*) FILTER (lang = 'nl') AS dutch
    FROM (SELECT post, unnest({{text_tokens}}) AS word FROM numbered) JOIN ({{build_dictionary}}) USING (word)
    WHERE length(word) >= 4
    GROUP BY post
),
guessed AS (
    SELECT
        coalesce(tag, '') AS tagged_lang,
        CASE WHEN english > dutch THEN 'en' WHEN dutch > english THEN 'nl' ELSE 'unknown' END AS guessed_lang,
        user_lang
    FROM numbered LEFT JOIN hits USING (post)
)
SELECT
    tagged_lang, guessed_lang, count(*) AS num_posts, count(*) FILTER (user_lang = guessed_lang) AS profile_agrees,
    count(*) / sum(count(*)) OVER (PARTITION BY tagged_lang) AS share
FROM guessed
GROUP BY tagged_lang, guessed_lang
