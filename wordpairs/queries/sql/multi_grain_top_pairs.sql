WITH {{main}},
by_period AS (
  WITH clean AS (
    SELECT w1, w2, occurrences,
      unnest([{'grain': 'year', 'period_start': year}, {'grain': 'century', 'period_start': year - year % 100},
              {'grain': 'all', 'period_start': 0}]) AS decade
    FROM yearly),
  {{mining}}
  FROM scores)
SELECT p.decade.grain, p.decade.period_start, score_rank::INTEGER AS rank, w1, w2, c12, npmi
FROM by_period AS p WHERE score_rank <= 10
