WITH texts AS (
    SELECT doc_id, regexp_extract_all({{ascii_lowered_text}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
),
items AS (
    SELECT
        CAST(item_id AS VARCHAR) AS item_id,
        regexp_extract_all({{ascii_lowered_text}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS width
    FROM benchmark
    WHERE width > 0
),
wanted AS (SELECT item_id, unnest({{word_windows}}) AS phrase FROM items),
present AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start, unnest({{word_windows}}) AS phrase
    FROM texts, (SELECT DISTINCT width FROM items)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id) FILTER (item_id IS NOT NULL)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM present JOIN wanted USING (phrase))
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
