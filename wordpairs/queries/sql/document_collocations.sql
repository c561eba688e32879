WITH texts AS (
  SELECT lang, regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+|[^\t-\r ]') AS tokens
  FROM documents WHERE lang IS NOT NULL),
stop AS (SELECT unnest(string_split('a and by for in is it of on that the to was with', ' '))),
clean AS (
  FROM (SELECT lang AS decade, unnest(tokens) AS w1, unnest(tokens[2:]) AS w2, 1 AS occurrences FROM texts)
  WHERE regexp_full_match(w1, '\p{L}+') AND regexp_full_match(w2, '\p{L}+')
    AND w1 NOT IN (FROM stop) AND w2 NOT IN (FROM stop)),
{{mining}}
SELECT decade AS lang, w1, w2, c12, npmi FROM collocations
