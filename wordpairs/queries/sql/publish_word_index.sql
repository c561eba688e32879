WITH {{main}}
SELECT word, decade, count(follower) AS n_followers, count(leader) AS n_leaders,
  coalesce((list(follower ORDER BY round(npmi, 9) DESC, follower) FILTER (leader IS NULL))[:5], []) AS followers,
  coalesce((list(leader ORDER BY round(npmi, 9) DESC, leader) FILTER (follower IS NULL))[:5], []) AS leaders
FROM (SELECT w1 AS word, decade, npmi, w2 AS follower, NULL AS leader FROM collocations
      UNION ALL SELECT w2, decade, npmi, NULL, w1 FROM collocations)
GROUP BY word, decade
