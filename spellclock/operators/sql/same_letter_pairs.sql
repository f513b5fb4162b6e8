-- The distinct words of `uses` with all words of `dictionary` that start alike and are at most three edits away.
WITH letters AS ({{dictionary_alphabet}}),
written AS (SELECT lang, word, {{single_byte_word}} AS bytes FROM (SELECT DISTINCT lang, word FROM uses), letters),
listed AS (SELECT lang, word, {{single_byte_word}} AS bytes FROM dictionary, letters),
pairs AS (
    SELECT
        written.lang,
        written.word,
        listed.word AS correct_word,
        abs(length(written.word) - length(listed.word)) AS length_diff,
        CASE WHEN length_diff <= 2 THEN levenshtein(written.bytes, listed.bytes) END AS edit_distance
    FROM written JOIN listed ON written.lang = listed.lang AND left(written.word, 1) = left(listed.word, 1)
)
SELECT * FROM pairs WHERE edit_distance <= 3
