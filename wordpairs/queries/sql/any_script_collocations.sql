WITH corpus AS (FROM bigram_lines),
{{records}},
{{stop_words}},
stop AS (SELECT nfc_normalize(word) FROM english_stop),
clean AS (
  FROM (SELECT year - year % 10 AS decade, nfc_normalize(w1) AS w1, nfc_normalize(w2) AS w2, occurrences FROM records)
  WHERE regexp_full_match(w1, '\p{L}[\p{L}\p{M}]*') AND regexp_full_match(w2, '\p{L}[\p{L}\p{M}]*')
    AND w1 NOT IN (FROM stop) AND w2 NOT IN (FROM stop)),
{{mining}}
SELECT decade, w1, w2, c12, npmi FROM collocations
