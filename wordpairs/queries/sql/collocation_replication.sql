WITH {{main}},
even_years AS (
  WITH clean AS (FROM yearly WHERE year % 2 = 0),
  {{mining}}
  FROM collocations),
odd_years AS (
  WITH clean AS (FROM yearly WHERE year % 2 = 1),
  {{mining}}
  FROM tested)
SELECT decade, pow(10, floor(log10(e.c12)))::BIGINT AS min_count, count(*) AS n_found, count(o.npmi) AS n_scored_again,
  count(*) FILTER (o.selected) AS n_found_again, n_found_again / n_found AS replication
FROM even_years AS e LEFT JOIN odd_years AS o USING (decade, w1, w2)
GROUP BY decade, min_count
