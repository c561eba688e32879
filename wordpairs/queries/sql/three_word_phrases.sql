WITH {{main}},
{{pages}},
chains AS (
  SELECT a.decade, a.w1, a.w2, b.w2 AS w3, a.c12 AS left_count, b.c12 AS right_count, least(a.npmi, b.npmi) AS npmi
  FROM collocations AS a JOIN collocations AS b ON a.decade = b.decade AND a.w2 = b.w1
  WHERE a.c12 >= 5 AND b.c12 >= 5 AND a.c12 <= 2 * b.c12 AND b.c12 <= 2 * a.c12)
SELECT chains.*, coalesce(seen, 0) AS page_hits
FROM chains LEFT JOIN (SELECT decade, w1, w2, w3, count(*) AS seen FROM places GROUP BY ALL) USING (decade, w1, w2, w3)
