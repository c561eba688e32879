-- Each word's five nearest neighbours per decade.
cells AS (
  SELECT decade, word, context, npmi / sqrt(sum(npmi * npmi) OVER (PARTITION BY decade, word)) AS weight
  FROM contexts WHERE selected QUALIFY count(*) OVER (PARTITION BY decade, word) >= 3),
neighbours AS (
  SELECT decade, a.word, b.word AS neighbour, count(*) AS n_shared, sum(a.weight * b.weight) AS cosine
  FROM cells AS a JOIN cells AS b USING (decade, context)
  WHERE a.word <> b.word GROUP BY ALL HAVING n_shared >= 2),
thesaurus AS (
  SELECT decade, word, (row_number() OVER by_cosine)::INTEGER AS rank, neighbour, n_shared, cosine
  FROM neighbours
  WINDOW by_cosine AS (PARTITION BY decade, word ORDER BY round(cosine, 9) DESC, neighbour)
  QUALIFY rank <= 5)
