-- Expression: `text` after the default cleaning.
regexp_replace(
    regexp_replace({{lowered_text}}, '[#@][^\n]+[' || {{white_space}} || ']', '', 'g'), '[[:punct:]]', '', 'g')
