WITH corpus AS (FROM bigram_lines),
{{records}},
counts AS (
  SELECT year - year % 10 AS decade, w1, w2, sum(occurrences) AS seen FROM records
  WHERE occurrences > 0 AND regexp_full_match(w1 || ' ' || w2, '[a-zA-Z]+ [a-zA-Z]+') GROUP BY ALL),
sizes AS (SELECT decade, count(*) AS n_pairs FROM counts GROUP BY ALL),
firsts AS (SELECT decade, w1, sum(seen) AS c1, count(*) AS n_followers FROM counts GROUP BY ALL),
seconds AS (SELECT decade, w2, count(*) AS n_leaders FROM counts GROUP BY ALL),
model AS (
  SELECT *, greatest(4 * coalesce(seen, 0) - 3, 0) * n_pairs + 3 * n_followers * n_leaders AS mass
  FROM firsts JOIN seconds USING (decade) JOIN sizes USING (decade) LEFT JOIN counts USING (decade, w1, w2))
SELECT decade, w1, (row_number() OVER (PARTITION BY decade, w1 ORDER BY mass DESC, w2))::INTEGER AS rank, w2,
  coalesce(seen, 0)::BIGINT AS c12, mass / (4 * n_pairs * c1) AS probability
FROM model QUALIFY rank <= 3
