WITH {{main}},
sociable AS (
  SELECT word, count(DISTINCT context) AS n_partners, sum(c12)::BIGINT AS occurrences
  FROM (SELECT w1 AS word, 'right ' || w2 AS context, c12 FROM counts
        UNION ALL SELECT w2, 'left ' || w1, c12 FROM counts)
  WHERE c12 > 0 GROUP BY word)
SELECT (row_number() OVER (ORDER BY n_partners DESC, word))::INTEGER AS rank, word, n_partners, occurrences,
  lower(word) IN (FROM stop) AS lower_is_listed
FROM sociable QUALIFY rank <= 100
