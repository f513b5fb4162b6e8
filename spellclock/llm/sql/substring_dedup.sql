WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words, 35 AS width FROM documents
),
windows AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start, unnest({{word_windows}}) AS phrase FROM texts
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + width)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY phrase) > 1)
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
