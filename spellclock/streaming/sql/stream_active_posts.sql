SELECT day, id, user_id, ts, time_bucket FROM ({{filter_active_posts}})
