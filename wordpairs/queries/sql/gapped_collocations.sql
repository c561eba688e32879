WITH {{pages}},
{{stop_words}},
ngrams AS (
  SELECT unnest(tokens) AS w1, unnest(tokens[distance + 1:]) AS w2, year, 1 AS occurrences, distance
  FROM (SELECT tokens, year, unnest([1, 2, 3, 4, 5]) AS distance FROM dated_pages)),
stop AS (FROM english_stop),
{{clean}},
{{mining}},
spreads AS (SELECT decade, w1, w2, list(distance) AS distances FROM clean GROUP BY ALL)
SELECT decade, w1, w2, c12, npmi,
  [len([seen FOR seen IN distances IF seen = wanted]) FOR wanted IN [1, 2, 3, 4, 5]] AS by_distance,
  list_avg(distances) AS mean_distance
FROM collocations JOIN spreads USING (decade, w1, w2)
