WITH {{main}}
SELECT w1, w2, year, occurrences FROM records
