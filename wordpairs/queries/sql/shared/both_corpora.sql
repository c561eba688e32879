-- The clean pair counts of `records` and of the fiction corpus, side by side.
both_corpora AS (
  WITH ngrams AS (
    SELECT w1, w2, year, occurrences AS in_main, 0 AS in_fiction FROM records
    UNION ALL
    SELECT w1, w2, year, 0, occurrences FROM fiction_bigrams WHERE year BETWEEN 0 AND 9999 AND occurrences >= 0),
  {{clean}}
  SELECT decade, w1, w2, sum(in_main)::BIGINT AS c12_main, sum(in_fiction)::BIGINT AS c12_fiction
  FROM clean GROUP BY ALL)
