WITH {{main}},
vectors AS (
  SELECT word, decade, count(*) AS size, sqrt(sum(npmi * npmi)) AS norm FROM contexts GROUP BY ALL HAVING size >= 5),
products AS (
  SELECT b.word, b.decade, count(*) AS n_shared, sum(a.npmi * b.npmi) AS dot
  FROM contexts AS a JOIN contexts AS b ON a.word = b.word AND a.context = b.context AND a.decade + 10 = b.decade
  GROUP BY ALL)
SELECT b.word, b.decade, b.size AS n_contexts, a.size AS n_previous, coalesce(n_shared, 0) AS n_shared,
  coalesce(dot, 0) / (a.norm * b.norm) AS cosine
FROM vectors AS a JOIN vectors AS b ON a.word = b.word AND a.decade + 10 = b.decade
LEFT JOIN products AS p ON p.word = b.word AND p.decade = b.decade
