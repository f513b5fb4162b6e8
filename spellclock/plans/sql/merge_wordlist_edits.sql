WITH edits AS (
    SELECT edit_id, lang, edit_kind, edited_at, {{cleaned_text}} AS word
    FROM (SELECT * RENAME (word AS text) FROM wordlist_edits)
),
deciding AS (
    SELECT * FROM edits
    WHERE lang IN ('en', 'nl') AND edit_kind IN ('add', 'remove') AND edited_at IS NOT NULL AND word <> ''
    QUALIFY 1 = row_number() OVER (PARTITION BY lang, word ORDER BY edited_at DESC, edit_id DESC)
)
SELECT lang, word, edit_id, entries IS NULL AS is_new
FROM ({{build_dictionary}}) FULL JOIN deciding USING (lang, word)
WHERE edit_kind IS DISTINCT FROM 'remove'
