WITH {{main}},
letter_runs AS (SELECT string_agg(repeat(chr(code::INTEGER), 4), '|') AS pattern FROM range(97, 123) AS letters(code)),
flagged AS (
  SELECT decade, w1, w2, npmi, lower(w1) = lower(w2) AS doubled,
    regexp_matches(lower(w1 || ' ' || w2), (FROM letter_runs)) AS letter_run,
    w1 || w2 = upper(w1 || w2) AS all_capitals,
    regexp_full_match(w1, '[A-Z][a-z]+') AND regexp_full_match(w2, '[A-Z][a-z]+') AND NOT EXISTS (
      FROM counts AS k WHERE k.decade = c.decade AND k.w1 = lower(c.w1) AND k.w2 = lower(c.w2) AND k.c12 > 0
    ) AS name_like
  FROM collocations AS c)
FROM flagged WHERE doubled OR letter_run OR all_capitals OR name_like
