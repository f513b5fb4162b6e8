-- The tokens of the filtered posts that have a candidate in `dictionary`.
WITH uses AS ({{active_tokens}})
SELECT * FROM uses JOIN ({{closest_words}}) USING (lang, word)
