-- Expression: the tokens of `clean_text`.
regexp_extract_all(clean_text, '[^' || {{white_space}} || ']+')
