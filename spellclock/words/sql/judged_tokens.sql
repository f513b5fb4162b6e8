-- Every token of the English and Dutch posts, with its distance and closest words if it is checked.
WITH dictionary AS ({{build_dictionary}}), uses AS (SELECT * FROM ({{post_tokens}}) WHERE lang IN ('en', 'nl'))
SELECT * EXCLUDE (entries), entries IS NOT NULL AS is_listed
FROM uses LEFT JOIN ({{closest_words}}) USING (lang, word) LEFT JOIN dictionary USING (lang, word)
