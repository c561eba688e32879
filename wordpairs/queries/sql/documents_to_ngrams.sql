WITH {{pages}}
SELECT w1, w2, year, count(*) AS occurrences FROM places GROUP BY ALL
