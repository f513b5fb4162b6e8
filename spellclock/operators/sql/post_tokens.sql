-- Every token of every post.
SELECT *, unnest({{text_tokens}}) AS word FROM (SELECT *, {{cleaned_text}} AS clean_text FROM posts)
