WITH posts AS ({{load_archive_posts}})
SELECT * FROM ({{signed_rank_tests}})
