list_transform(range(len(words) - width + 1), lambda skipped: array_to_string(words[skipped + 1:skipped + width], ' '))
