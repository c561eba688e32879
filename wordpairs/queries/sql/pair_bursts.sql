WITH {{main}},
calendar AS (
  SELECT year, sum(occurrences) AS year_total,
    sum(sum(occurrences)) OVER (ORDER BY year RANGE BETWEEN 10 PRECEDING AND 1 PRECEDING) AS span_total
  FROM yearly GROUP BY year),
series AS (
  SELECT *, (sum(occurrences) OVER span)::BIGINT AS in_span
  FROM yearly JOIN calendar USING (year)
  WINDOW span AS (PARTITION BY w1, w2 ORDER BY year RANGE BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT w1, w2, year, occurrences, in_span AS earlier, (occurrences / year_total) / (in_span / span_total) AS ratio
FROM series
WHERE occurrences >= 20 AND in_span > 0 AND in_span < occurrences
  AND span_total * occurrences >= year_total * in_span * 20
