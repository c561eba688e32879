WITH {{main}},
runs AS (SELECT *, decade - 10 * row_number() OVER (PARTITION BY w1, w2 ORDER BY decade) AS run FROM collocations)
SELECT w1, w2, min(decade) AS first_decade, max(decade) AS last_decade, count(*)::INTEGER AS n_decades,
  max(run_length)::INTEGER AS longest_run, first(decade ORDER BY round(npmi, 9) DESC, decade) AS peak_decade,
  first(npmi ORDER BY round(npmi, 9) DESC, decade) AS peak_npmi
FROM (SELECT *, count(*) OVER (PARTITION BY w1, w2, run) AS run_length FROM runs)
GROUP BY w1, w2
