-- The yearly counts of `records` after all corrections.
{{winners}},
corrected_counts AS (
  SELECT w1, w2, year, sum(occurrences)::BIGINT AS occurrences, false AS corrected
  FROM records ANTI JOIN winners USING (w1, w2, year) GROUP BY ALL
  UNION ALL SELECT w1, w2, year, occurrences, true FROM winners WHERE change_type = 'set')
