WITH RECURSIVE texts AS (
    SELECT
        doc_id,
        regexp_extract_all({{ascii_lowered_text}}, '[^\x20\x09-\x0D]+') AS words,
        greatest(least(len(words), 4), 1) AS width
    FROM documents
),
sets AS (SELECT doc_id, list_sort(list_distinct({{word_windows}})) AS shingles FROM texts),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM postings AS one JOIN postings AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT
    doc_id,
    len(shingles) AS n_shingles,
    component_id,
    CASE WHEN len(shingles) = 0 THEN doc_id ELSE min(doc_id) OVER (PARTITION BY shingles) END AS copy_of
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
