"""Explicit schemas. Jobs never infer a schema, so a field missing from one day's data cannot change a query plan."""

# The fields that the study reads from each archive line.
RAW_POST_SCHEMA = """
    id BIGINT, text STRING, lang STRING, timestamp_ms STRING,
    user STRUCT<id: BIGINT, name: STRING, lang: STRING, verified: BOOLEAN, time_zone: STRING, utc_offset: INT>,
    delete STRING
"""

RAW_NOTICE_SCHEMA = "delete STRUCT<status: STRUCT<id: BIGINT, user_id: BIGINT>>"

ARCHIVE_POSTS_SCHEMA = """
    day STRING, id BIGINT, text STRING, lang STRING, user_lang STRING, user_id BIGINT, username STRING,
    verified BOOLEAN, timestamp_ms STRING, time_zone STRING, utc_offset INT
"""

POSTS_SCHEMA = f"{ARCHIVE_POSTS_SCHEMA}, received_at TIMESTAMP_NTZ"

DELETE_NOTICES_SCHEMA = "post_id BIGINT, user_id BIGINT, deleted_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"

TABLE_SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "delete_notices": DELETE_NOTICES_SCHEMA,
    "archive_lines": "path STRING, line_no BIGINT, line STRING",
    "english_words": "word STRING",
    "dutch_words": "word STRING",
    "wordlist_edits": "edit_id BIGINT, lang STRING, word STRING, edit_kind STRING, edited_at TIMESTAMP_NTZ",
    "word_reviews": "review_id BIGINT, lang STRING, word STRING, is_typo BOOLEAN, intended STRING",
}

SCORED_POSTS_SCHEMA = """
    day STRING, tweet_id BIGINT, text STRING, lang STRING, user_lang STRING, user_id BIGINT, username STRING,
    verified BOOLEAN, timestamp_ms STRING, time_zone STRING, utc_offset INT, ts TIMESTAMP_NTZ, hour INT, minute INT,
    second INT, time_window_count INT, time_bucket STRING, clean_text STRING, num_words BIGINT, num_mistakes BIGINT,
    mistake_ratio DOUBLE
"""

STAGE_COUNTS_SCHEMA = (
    "day STRING, prefilter BIGINT, postfilter BIGINT, processed BIGINT"
)

NIGHTLY_TESTS_SCHEMA = """
    call_no INT, day STRING, bucket_1 STRING, bucket_2 STRING, stored_posts BIGINT, n_rows BIGINT, n BIGINT,
    statistic DOUBLE, z DOUBLE, p_value DOUBLE
"""

CLOSEST_SPELLINGS_SCHEMA = "day STRING, lang STRING, tweet_word STRING, correct_words ARRAY<STRING>, edit_distance BIGINT"
