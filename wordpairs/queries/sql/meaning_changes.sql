WITH {{stop_words}},
stop AS (FROM english_stop),
ngrams AS (FROM newspaper_bigrams WHERE year BETWEEN 0 AND 9999 AND occurrences >= 0),
{{clean}},
{{mining}},
cells AS (
  SELECT word, decade, context, npmi / sqrt(sum(npmi * npmi) OVER (PARTITION BY word, decade)) AS weight
  FROM (SELECT decade, w1 AS word, 'right ' || w2 AS context, npmi FROM scores
        UNION ALL SELECT decade, w2, 'left ' || w1, npmi FROM scores)
  WHERE npmi > 0 QUALIFY count(*) OVER (PARTITION BY word, decade) >= 10),
cosines AS (
  SELECT word, a.decade AS earlier, b.decade AS later, sum(a.weight * b.weight) AS cosine
  FROM cells AS a JOIN cells AS b USING (word, context) WHERE a.decade < b.decade GROUP BY ALL),
cuts AS (
  SELECT word, decade AS turning_decade, (rank() OVER (PARTITION BY word ORDER BY decade) - 1)::INTEGER AS n_before,
    (rank() OVER (PARTITION BY word ORDER BY decade DESC))::INTEGER AS n_after
  FROM (SELECT DISTINCT word, decade FROM cells) QUALIFY n_before >= 2 AND n_after >= 2),
sides AS (
  SELECT word, turning_decade, n_before, n_after,
    sum(IF(later < turning_decade, cosine, 0)) AS old, sum(IF(earlier >= turning_decade, cosine, 0)) AS new,
    sum(IF(earlier < turning_decade AND later >= turning_decade, cosine, 0)) AS mixed
  FROM cuts JOIN cosines USING (word) GROUP BY ALL),
best AS (
  FROM sides
  QUALIFY rank() OVER (PARTITION BY word ORDER BY round(old / n_before + new / n_after, 9) DESC, turning_decade) = 1)
SELECT word, turning_decade, n_before, n_after,
  2 * (old + new) / (n_before * (n_before - 1) + n_after * (n_after - 1)) AS "within",
  mixed / (n_before * n_after) AS across, 1 - across / "within" AS shift
FROM best WHERE old + new > 0
