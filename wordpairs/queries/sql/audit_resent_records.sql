WITH {{main}},
copies AS (SELECT *, row_number() OVER (PARTITION BY record_id, line) = 1 AS is_original FROM clean),
pairs AS (
  SELECT decade, w1, w2, count(*) AS n_rows, count(*) FILTER (is_original) AS n_records,
    sum(occurrences) AS c12, sum(occurrences) FILTER (is_original) AS once
  FROM copies GROUP BY ALL)
SELECT decade, sum(n_rows)::BIGINT AS n_rows, sum(n_records)::BIGINT AS n_records, sum(c12)::BIGINT AS n,
  sum(once)::BIGINT AS n_once, count(*) FILTER (c12 >= 2 AND once = 1) AS n_rescued
FROM pairs GROUP BY decade
