WITH {{main}},
{{verdicts}},
judged AS (SELECT verdict, npmi FROM verdicts JOIN scores USING (decade, w1, w2))
SELECT cutoff_percent::INTEGER AS cutoff_percent, count(*) FILTER (verdict = 'GOOD') AS n_good,
  count(*) FILTER (verdict = 'BAD') AS n_bad, n_good / nullif(n_good + n_bad, 0) AS "precision",
  n_good / nullif((SELECT count(*) FROM judged WHERE verdict = 'GOOD'), 0) AS recall
FROM range(0, 100, 5) AS cutoffs(cutoff_percent) LEFT JOIN judged ON npmi >= cutoff_percent / 100 - 1e-12
GROUP BY cutoff_percent
