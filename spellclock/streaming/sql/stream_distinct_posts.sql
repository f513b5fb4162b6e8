SELECT day, id, received_at, user_id, text
FROM posts
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY day, id ORDER BY received_at, user_id NULLS FIRST, text NULLS FIRST)
