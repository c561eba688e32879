WITH {{main}},
measured AS (
  SELECT decade, w1, w2, npmi, (c12 - c1::HUGEINT * c2 / n) / sqrt(c12) AS t_score,
    2 * c12::HUGEINT / (c1::HUGEINT + c2) AS dice, c12 * pmi AS local_mi
  FROM collocations)
SELECT *, row_number() OVER (PARTITION BY decade ORDER BY round(t_score, 6) DESC, w1, w2) AS t_rank,
  row_number() OVER (PARTITION BY decade ORDER BY dice DESC, w1, w2) AS dice_rank
FROM measured
