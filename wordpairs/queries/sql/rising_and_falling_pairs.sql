WITH {{main}},
moves AS (
  SELECT b.decade, b.w1, b.w2, a.npmi AS previous_npmi, b.npmi, round(b.npmi - a.npmi, 9) AS change
  FROM scores AS a JOIN scores AS b ON a.decade + 10 = b.decade AND a.w1 = b.w1 AND a.w2 = b.w2)
SELECT decade, CASE WHEN change > 0 THEN 'rising' ELSE 'falling' END AS direction,
  (row_number() OVER (PARTITION BY decade, change > 0 ORDER BY abs(change) DESC, w1, w2))::INTEGER AS rank,
  w1, w2, previous_npmi, npmi
FROM moves WHERE change <> 0 QUALIFY rank <= 10
