WITH {{main}},
lists AS (SELECT decade, list(w1 || ' ' || w2) AS pairs FROM collocations GROUP BY decade)
SELECT a.decade AS decade_a, b.decade AS decade_b, len(a.pairs) AS n_a, len(b.pairs) AS n_b,
  len(list_intersect(a.pairs, b.pairs)) AS n_shared, n_shared / (n_a + n_b - n_shared) AS jaccard
FROM lists AS a JOIN lists AS b ON a.decade < b.decade
