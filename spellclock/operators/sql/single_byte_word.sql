-- Expression: `word` with one byte per code point, since `levenshtein` counts bytes. The dictionary's non-ASCII
-- characters, given in `alphabet`, become capitals and marks that no cleaned word holds; all others become "?".
regexp_replace(
    translate(word, alphabet, left('ABCDEFGHIJKLMNOPQRSTUVWXYZ!"#$%&()*+,-./:;<=>@[]^_`|~', length(alphabet))),
    '[^[:ascii:]]', '?', 'g')
