WITH {{main}},
{{both_corpora}},
sizes AS (SELECT decade, sum(c12_main) AS m, sum(c12_fiction) AS f FROM both_corpora GROUP BY decade),
ratios AS (
  SELECT *, log2(((c12_fiction::DOUBLE + 0.5) / f) / ((c12_main::DOUBLE + 0.5) / m)) AS log_ratio
  FROM both_corpora JOIN sizes USING (decade) WHERE m > 0 AND f > 0 AND c12_main + c12_fiction >= 20)
SELECT decade, CASE WHEN log_ratio > 0 THEN 'fiction' ELSE 'main' END AS side,
  (row_number() OVER by_lean)::INTEGER AS rank, w1, w2, c12_main, c12_fiction, log_ratio
FROM ratios WHERE round(log_ratio, 9) <> 0
WINDOW by_lean AS (PARTITION BY decade, log_ratio > 0 ORDER BY abs(round(log_ratio, 9)) DESC, w1, w2)
QUALIFY rank <= 20
