SELECT lang, word, neighbour AS suggestion, distance AS edit_distance
FROM ({{unlisted_neighbours}})
QUALIFY 1 = row_number() OVER (PARTITION BY lang, word ORDER BY distance, neighbour)
