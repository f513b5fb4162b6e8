WITH kinds AS (
    SELECT
        lang, time_bucket, user_id,
        list_transform(correct_words, lambda meant: length(meant) - length(tweet_word)) AS growths,
        list_transform(
            range(1, length(tweet_word)),
            lambda i: left(tweet_word, i - 1) || tweet_word[i + 1] || tweet_word[i] || substr(tweet_word, i + 2)
        ) AS swaps,
        CASE
            WHEN edit_distance = 1 AND list_contains(growths, 0) THEN 'wrong_letter'
            WHEN edit_distance = 1 AND list_contains(growths, 1) THEN 'missing_letter'
            WHEN edit_distance = 1 THEN 'extra_letter'
            WHEN list_has_any(swaps, correct_words) THEN 'swap'
            ELSE 'several_edits'
        END AS kind
    FROM ({{mistake_occurrences}})
)
SELECT
    lang, time_bucket, kind, count(*) AS occurrences, count(DISTINCT user_id) AS num_users,
    count(*) / sum(count(*)) OVER (PARTITION BY lang, time_bucket) AS share
FROM kinds
GROUP BY lang, time_bucket, kind
