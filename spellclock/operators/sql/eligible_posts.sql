SELECT * FROM ({{timed_posts}}) WHERE user_id IS NOT NULL AND (lang LIKE 'nl%' OR lang LIKE '%en')
