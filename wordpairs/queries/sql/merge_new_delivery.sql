WITH {{main}},
dated AS (
  SELECT *, floor(epoch(exported_at) / 86400) = (SELECT floor(epoch(max(exported_at)) / 86400) FROM corpus) AS is_new
  FROM clean)
SELECT decade, w1, w2, sum(occurrences)::BIGINT AS c12, coalesce(sum(occurrences) FILTER (is_new), 0)::BIGINT AS added,
  CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'untouched' END AS status
FROM dated GROUP BY ALL
