-- The unlisted words of four letters or more, each with every dictionary word at most two edits away.
WITH dictionary AS ({{build_dictionary}}),
letters AS ({{dictionary_alphabet}}),
written AS (
    SELECT *, {{single_byte_word}} AS bytes, unnest(range(length(word) - 2, length(word) + 3)) AS size
    FROM ({{judged_words}}), letters
    WHERE NOT is_listed AND length(word) >= 4
),
listed AS (SELECT lang, word AS neighbour, {{single_byte_word}} AS bytes, length(word) AS size FROM dictionary, letters)
SELECT
    lang, word, occurrences, edit_distance AS checker_distance, neighbour,
    levenshtein(written.bytes, listed.bytes) AS distance
FROM written JOIN listed USING (lang, size)
WHERE distance <= 2
