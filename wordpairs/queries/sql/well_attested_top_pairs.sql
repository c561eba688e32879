WITH {{main}},
spread AS (
  SELECT decade, w1, w2, (count(DISTINCT year) FILTER (occurrences > 0))::INTEGER AS n_years,
    sum(CASE WHEN regexp_full_match(fields[5], '[0-9]{1,18}') THEN fields[5]::BIGINT ELSE 0 END)::BIGINT AS n_books
  FROM clean GROUP BY ALL)
SELECT decade, (row_number() OVER by_score)::INTEGER AS rank, w1, w2, c12, n_years, n_books, npmi
FROM tested JOIN spread USING (decade, w1, w2)
WHERE selected AND c12 >= 20 AND n_years >= 3 AND n_books >= 10
WINDOW by_score AS (PARTITION BY decade ORDER BY score_rank)
QUALIFY rank <= 10
