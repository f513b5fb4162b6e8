-- Every token of the filtered posts, with its place in the text.
SELECT *, unnest({{text_tokens}}) AS word, generate_subscripts({{text_tokens}}, 1) AS word_no
FROM (SELECT *, {{cleaned_text}} AS clean_text FROM ({{filter_active_posts}}))
