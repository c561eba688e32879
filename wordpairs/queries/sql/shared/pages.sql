-- The dated pages, and the `places` of their adjacent tokens.
dated_pages AS (
  SELECT *, year - year % 10 AS decade, regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+|[^\t-\r ]') AS tokens
  FROM book_pages WHERE text IS NOT NULL AND year BETWEEN 0 AND 9999),
places AS (
  FROM (SELECT page_id, book_id, year, decade, scanned_at, unnest(range(1, len(tokens) + 1))::INTEGER AS position,
          unnest(tokens) AS w1, unnest(tokens[2:]) AS w2, unnest(tokens[3:]) AS w3
        FROM dated_pages)
  WHERE w2 IS NOT NULL)
