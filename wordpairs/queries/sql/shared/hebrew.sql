-- The Hebrew corpus, mined with its own alphabet and stop list.
corpus AS (FROM hebrew_lines),
{{records}},
{{stop_words}},
stop AS (SELECT word FROM stop_words WHERE list_name = 'heb'),
clean AS (
  SELECT *, year - year % 10 AS decade FROM records
  WHERE regexp_full_match(w1, '[\x{05D0}-\x{05EA}]+') AND regexp_full_match(w2, '[\x{05D0}-\x{05EA}]+')
    AND w1 NOT IN (FROM stop) AND w2 NOT IN (FROM stop)),
{{mining}}
