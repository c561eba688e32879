WITH {{main}}
SELECT w1, w2, year, occurrences FROM records WHERE w1 NOT IN (FROM stop) AND w2 NOT IN (FROM stop)
