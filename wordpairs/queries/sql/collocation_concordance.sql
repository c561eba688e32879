WITH {{main}},
{{pages}},
hits AS (
  SELECT *, (row_number() OVER (PARTITION BY decade, w1, w2 ORDER BY page_id, position))::INTEGER AS hit_no,
    count(*) OVER (PARTITION BY decade, w1, w2) AS n_hits
  FROM places SEMI JOIN collocations USING (decade, w1, w2))
SELECT hits.decade, w1, w2, hit_no, n_hits, page_id, position,
  coalesce(array_to_string(tokens[greatest(1, position - 5):position - 1], ' '), '') AS left_context,
  coalesce(array_to_string(tokens[position + 2:position + 6], ' '), '') AS right_context
FROM hits JOIN dated_pages USING (page_id) WHERE hit_no <= 3
