SELECT * EXCLUDE (path, record, in_archive_file, is_blank)
FROM ({{parsed_archive_lines}})
WHERE in_archive_file AND NOT is_blank
