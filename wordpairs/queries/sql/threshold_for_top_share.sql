WITH {{main}},
lists AS (SELECT decade, list(npmi ORDER BY npmi DESC) AS ordered, sum(npmi) AS total FROM scores GROUP BY decade)
SELECT decade, top_percent, len(ordered) AS n_scores, ceil(n_scores * top_percent / 100)::BIGINT AS k,
  ordered[k] AS min_npmi, CASE WHEN total > 0 THEN min_npmi / total END AS rel_min_npmi
FROM (SELECT *, unnest([1, 5, 10, 25]) AS top_percent FROM lists)
