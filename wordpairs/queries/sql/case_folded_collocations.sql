WITH corpus AS (FROM bigram_lines),
{{records}},
{{stop_words}},
ngrams AS (
  SELECT lower(r.w1) AS w1, lower(r.w2) AS w2, year, occurrences
  FROM records AS r WHERE regexp_full_match(r.w1 || r.w2, '[a-zA-Z]+')),
stop AS (SELECT lower(word) FROM english_stop WHERE regexp_full_match(word, '[a-zA-Z]+')),
{{clean}},
{{mining}}
SELECT decade, w1, w2, c12, npmi FROM collocations
