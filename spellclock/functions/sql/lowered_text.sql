-- Expression: `text` without repost marks, lower-cased by the full Unicode rules (dotted I, final sigma).
CASE WHEN text IS NOT NULL THEN lower(regexp_replace(
    replace(
        coalesce(array_to_string(list_filter(
            regexp_extract_all(text, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+'), lambda run: run <> 'RT'), ''), ''),
        'İ', 'i' || chr(775)),
    '([\p{Lu}\p{Ll}\p{Lt}][\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}.:''’]*)Σ'
        || '([\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}.:''’]*([^\p{Lu}\p{Ll}\p{Lt}\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}.:''’]|$))',
    '\1ς\2', 'g')) END
