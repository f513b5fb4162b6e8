-- Expression: `timestamp_ms` as a number, if it is usable.
CASE WHEN regexp_full_match(timestamp_ms, '[0-9]{1,13}') THEN CAST(timestamp_ms AS BIGINT) END
