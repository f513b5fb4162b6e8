WITH dictionary AS ({{build_dictionary}}),
uses AS ({{active_tokens}}),
checked AS (
    SELECT min_word_len, max_length_diff, max_edit_dist, lang, word, min(edit_distance) > 0 AS is_mistake
    FROM ({{same_letter_pairs}})
    JOIN (VALUES (3), (4), (6)) AS lengths (min_word_len) ON length(word) >= min_word_len
    JOIN (VALUES (1), (2)) AS gaps (max_length_diff) ON length_diff <= max_length_diff
    JOIN (VALUES (1), (2), (3)) AS distances (max_edit_dist) ON edit_distance <= max_edit_dist
    GROUP BY ALL
),
counts AS (
    SELECT
        min_word_len, max_length_diff, max_edit_dist, day, id,
        count(*) AS num_words, count(*) FILTER (is_mistake) AS num_mistakes
    FROM uses JOIN checked USING (lang, word)
    GROUP BY ALL
)
SELECT
    min_word_len, max_length_diff, max_edit_dist, time_bucket,
    count(*) AS num_posts,
    CAST(sum(num_words) AS BIGINT) AS total_words,
    CAST(sum(num_mistakes) AS BIGINT) AS total_mistakes,
    avg(num_mistakes / num_words) AS avg_mistake_ratio
FROM ({{filter_active_posts}}) JOIN counts USING (day, id)
GROUP BY ALL
