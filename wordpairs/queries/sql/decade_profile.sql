WITH {{main}}
SELECT decade, any_value(e.n) AS n, count(*) AS n_pairs,
  (SELECT count(*) FROM word_totals AS w WHERE w.decade = e.decade) AS n_words,
  count(*) FILTER (e.c12 <= 1) AS n_rare, count(*) FILTER (e.fate = 'exclusive') AS n_exclusive,
  count(*) FILTER (e.fate = 'independent') AS n_independent, count(t.npmi) AS n_scored,
  count(*) FILTER (selected) AS n_selected, sum(t.npmi) AS npmi_sum
FROM explained AS e LEFT JOIN tested AS t USING (decade, w1, w2)
GROUP BY e.decade
