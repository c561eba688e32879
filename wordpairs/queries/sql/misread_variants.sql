WITH {{main}},
candidates AS (
  SELECT v.*, t.w1 AS target_w1, t.w2 AS target_w2, t.c12 AS target_c12, v.w2 AS seen, t.w2 AS meant
  FROM counts AS v JOIN collocations AS t ON v.decade = t.decade AND v.w1 = t.w1
  UNION ALL
  SELECT v.*, t.w1, t.w2, t.c12, v.w1, t.w1
  FROM counts AS v JOIN collocations AS t ON v.decade = t.decade AND v.w2 = t.w2)
SELECT decade, w1, w2, c12, target_w1, target_w2, target_c12
FROM candidates
WHERE c12 > 0 AND target_c12 >= 5 * c12::HUGEINT AND lower(seen) <> lower(meant)
  AND CASE WHEN least(len(seen), len(meant)) >= 5 AND abs(len(seen) - len(meant)) <= 1
           THEN levenshtein(seen, meant) = 1 END
QUALIFY row_number() OVER (PARTITION BY decade, w1, w2 ORDER BY target_c12 DESC, target_w1, target_w2) = 1
