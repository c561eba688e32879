WITH {{main}},
{{pages}},
{{thesaurus}},
unusual AS (
  FROM places ANTI JOIN (FROM counts WHERE c12 > 0) USING (decade, w1, w2)
  WHERE regexp_full_match(w1 || w2, '[a-zA-Z]+') AND w1 NOT IN (FROM stop) AND w2 NOT IN (FROM stop)),
swaps AS (
  SELECT unusual.*, neighbour AS suggested_w1, w2 AS suggested_w2, cosine
  FROM unusual JOIN thesaurus ON thesaurus.decade = unusual.decade AND word = w1
  UNION ALL SELECT unusual.*, w1, neighbour, cosine
  FROM unusual JOIN thesaurus ON thesaurus.decade = unusual.decade AND word = w2)
SELECT page_id, position, swaps.w1, swaps.w2, (count(*) OVER (PARTITION BY page_id, position))::INTEGER AS n_candidates,
  suggested_w1, suggested_w2, npmi * cosine AS score
FROM swaps JOIN collocations AS usual
  ON usual.decade = swaps.decade AND usual.w1 = suggested_w1 AND usual.w2 = suggested_w2 AND npmi > 0
QUALIFY row_number() OVER (PARTITION BY page_id, position ORDER BY round(score, 9) DESC, suggested_w1, suggested_w2) = 1
