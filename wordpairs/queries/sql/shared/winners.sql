-- The correction in force for each key.
winners AS (
  SELECT w1, w2, year, correction_id, issued_at, change_type,
    CASE WHEN change_type = 'set' THEN occurrences END AS occurrences
  FROM count_corrections AS c
  WHERE w1 IS NOT NULL AND w2 IS NOT NULL AND year BETWEEN 0 AND 9999
    AND (change_type = 'delete' OR change_type = 'set' AND c.occurrences >= 0)
  QUALIFY row_number() OVER (PARTITION BY w1, w2, year ORDER BY issued_at DESC, correction_id DESC) = 1)
