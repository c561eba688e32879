WITH {{main}}
SELECT w1, w2, min(year) AS first_year, max(year) AS last_year, first(record_id ORDER BY year, record_id) AS record_id
FROM clean WHERE occurrences > 0 GROUP BY w1, w2
