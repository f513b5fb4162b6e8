SELECT
    left(path, 10) AS folder,
    CASE
        WHEN NOT in_archive_file THEN 'stray_file'
        WHEN is_blank THEN 'blank'
        WHEN record IS NULL THEN 'malformed'
        WHEN json_type(record, '$.delete') <> 'NULL' THEN 'delete_notice'
        WHEN id IS NULL AND text IS NULL AND user_id IS NULL THEN 'other_notice'
        WHEN id IS NULL OR text IS NULL OR user_id IS NULL OR {{posting_millis}} IS NULL THEN 'incomplete_post'
        ELSE 'post'
    END AS kind,
    count(*) AS num_lines,
    count(DISTINCT path) AS num_files
FROM ({{parsed_archive_lines}})
GROUP BY ALL
