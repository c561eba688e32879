WITH {{main}}
SELECT decade, lower(k.w1) AS w1, lower(k.w2) AS w2, count(*) AS n_spellings, count(c.npmi) AS n_selected,
  sum(k.c12)::BIGINT AS c12, first(k.w1 || ' ' || k.w2 ORDER BY k.c12 DESC, k.w1, k.w2) AS usual_spelling,
  max(k.c12) / sum(k.c12) AS usual_share
FROM counts AS k LEFT JOIN collocations AS c USING (decade, w1, w2)
WHERE k.c12 > 0
GROUP BY 1, 2, 3 HAVING n_spellings >= 2 AND n_selected >= 1
