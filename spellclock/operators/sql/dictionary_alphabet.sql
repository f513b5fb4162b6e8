-- The non-ASCII characters of `dictionary`, as one string.
SELECT coalesce(string_agg(DISTINCT letter, '' ORDER BY letter), '') AS alphabet
FROM (SELECT unnest(regexp_extract_all(word, '[^[:ascii:]]')) AS letter FROM dictionary)
