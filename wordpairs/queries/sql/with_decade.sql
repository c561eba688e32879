WITH {{main}}
SELECT w1, w2, year, occurrences, year // 10 * 10 AS decade FROM records
