-- The pairs selected in just one of `tested` and `retested`.
changes AS (
  SELECT decade, w1, w2, CASE WHEN b.selected THEN 'gained' ELSE 'lost' END AS change,
    a.npmi AS old_npmi, b.npmi AS new_npmi
  FROM tested AS a FULL JOIN retested AS b USING (decade, w1, w2)
  WHERE coalesce(a.selected, false) <> coalesce(b.selected, false))
