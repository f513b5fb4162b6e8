WITH times AS (
    SELECT user_id, epoch_ms({{posting_millis}}) AS posted FROM posts WHERE user_id IS NOT NULL AND posted IS NOT NULL
),
starts AS (
    SELECT user_id, posted, posted AS session_start FROM times
    QUALIFY coalesce(posted > lag(posted) OVER (PARTITION BY user_id ORDER BY posted) + INTERVAL 30 MINUTE, true)
)
SELECT user_id, session_start, max(posted) AS session_end, count(*) AS num_posts
FROM times ASOF JOIN starts USING (user_id, posted)
GROUP BY ALL
