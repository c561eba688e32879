WITH {{main}},
{{pages}}
SELECT decade, w1, w2, count(*) AS n_hits, count(DISTINCT page_id) AS n_pages,
  min(scanned_at) AS first_seen, max(scanned_at) AS last_seen
FROM places SEMI JOIN collocations USING (decade, w1, w2) GROUP BY ALL
