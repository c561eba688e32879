WITH {{main}},
by_period AS (
  WITH clean AS (SELECT year - year % 5 - unnest([0, 5]) AS decade, w1, w2, occurrences FROM yearly),
  {{mining}}
  FROM scores)
SELECT decade AS period_start, score_rank::INTEGER AS rank, w1, w2, c12, npmi FROM by_period WHERE score_rank <= 10
