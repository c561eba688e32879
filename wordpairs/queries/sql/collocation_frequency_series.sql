WITH {{main}},
calendar AS (
  SELECT year, sum(occurrences) AS year_total,
    sum(sum(occurrences)) OVER (ORDER BY year RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS span_total
  FROM yearly GROUP BY year),
series AS (
  SELECT *, (sum(occurrences) OVER span)::BIGINT AS in_span
  FROM yearly JOIN calendar USING (year)
  WINDOW span AS (PARTITION BY w1, w2 ORDER BY year RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING))
SELECT w1, w2, year, occurrences, 1e6 * occurrences / year_total AS per_million, 1e6 * in_span / span_total AS smoothed
FROM series SEMI JOIN collocations USING (w1, w2) WHERE occurrences > 0
