-- The posts with `clean_text` after word-wise cleaning.
SELECT
    * EXCLUDE (text),
    regexp_replace(
        regexp_replace({{lowered_text}}, '[#@][^' || {{white_space}} || ']+', '', 'g'), '[[:punct:]]', '', 'g'
    ) AS clean_text
FROM (SELECT * REPLACE (regexp_replace(text, 'https?://[^' || {{white_space}} || ']+', '', 'g') AS text) FROM posts)
