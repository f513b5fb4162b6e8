SELECT day, id, clean_text, CAST(coalesce(len({{text_tokens}}), 0) AS INTEGER) AS num_tokens
FROM (SELECT day, id, {{cleaned_text}} AS clean_text FROM posts)
