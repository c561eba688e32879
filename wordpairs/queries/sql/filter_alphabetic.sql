WITH {{main}}
SELECT w1, w2, year, occurrences FROM records
WHERE regexp_full_match(w1, '[a-zA-Z]+') AND regexp_full_match(w2, '[a-zA-Z]+')
