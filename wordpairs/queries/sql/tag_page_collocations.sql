WITH {{main}},
{{pages}},
marks AS (
  SELECT page_id, list_reduce(
    list([position] ORDER BY position),
    lambda kept, hit: CASE WHEN hit[1] > kept[-1] + 1 THEN kept || hit ELSE kept END) AS found
  FROM places SEMI JOIN collocations USING (decade, w1, w2) GROUP BY page_id)
SELECT page_id, len(tokens)::INTEGER AS n_tokens, coalesce(len(found), 0)::INTEGER AS n_marked,
  coalesce(found, []) AS positions
FROM dated_pages LEFT JOIN marks USING (page_id)
