WITH {{main}}
SELECT w1, w2, year, decade, occurrences FROM yearly
