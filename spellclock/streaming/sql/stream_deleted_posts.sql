SELECT DISTINCT
    id,
    posts.user_id,
    posts.received_at AS post_received_at,
    notices.received_at AS notice_received_at,
    CAST(floor((epoch_us(notices.received_at) - epoch_us(posts.received_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM posts JOIN delete_notices AS notices ON post_id = id AND notices.user_id = posts.user_id
WHERE notices.received_at BETWEEN posts.received_at - INTERVAL 48 HOUR AND posts.received_at + INTERVAL 48 HOUR
