SELECT lang, word, list(neighbour ORDER BY neighbour) AS missed_words, checker_distance, occurrences
FROM ({{unlisted_neighbours}})
WHERE left(word, 1) <> left(neighbour, 1) AND right(word, 1) = right(neighbour, 1) AND distance = 1
GROUP BY ALL
