-- From `ngrams` and the words of `stop` to `clean`.
clean AS (
  SELECT *, year - year % 10 AS decade FROM ngrams
  WHERE regexp_full_match(w1, '[a-zA-Z]+') AND regexp_full_match(w2, '[a-zA-Z]+')
    AND w1 NOT IN (FROM stop) AND w2 NOT IN (FROM stop))
