-- Every archive line with its post fields, which are null unless the line is one JSON object.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS record
    FROM archive_lines
)
SELECT
    path,
    record,
    regexp_full_match(path, '[0-9]{4}-[0-9]{2}/[0-9]{2}/[0-9]{2}/[^/]+\.json\.bz2') AS in_archive_file,
    regexp_full_match(line, '[ \t]*') AS is_blank,
    replace(left(path, 10), '/', '-') AS day,
    CASE WHEN json_type(record, '$.id') LIKE '%BIGINT' THEN TRY_CAST(record ->> '$.id' AS BIGINT) END AS id,
    record ->> '$.text' AS text,
    record ->> '$.lang' AS lang,
    record ->> '$.user.lang' AS user_lang,
    CASE WHEN json_type(record, '$.user.id') LIKE '%BIGINT'
        THEN TRY_CAST(record ->> '$.user.id' AS BIGINT) END AS user_id,
    record ->> '$.user.name' AS username,
    CASE WHEN json_type(record, '$.user.verified') = 'BOOLEAN'
        THEN CAST(record ->> '$.user.verified' AS BOOLEAN) END AS verified,
    record ->> '$.timestamp_ms' AS timestamp_ms,
    record ->> '$.user.time_zone' AS time_zone,
    CASE WHEN json_type(record, '$.user.utc_offset') LIKE '%BIGINT'
        THEN TRY_CAST(record ->> '$.user.utc_offset' AS INTEGER) END AS utc_offset
FROM parsed
