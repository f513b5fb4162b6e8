SELECT
    id, user_id, username, lang, text,
    min(day) OVER (PARTITION BY id) AS first_day,
    received_at AS last_received_at,
    count(*) OVER (PARTITION BY id) AS deliveries
FROM posts
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY received_at DESC, text DESC NULLS LAST, lang DESC NULLS LAST, username DESC NULLS LAST,
        user_id DESC NULLS LAST)
