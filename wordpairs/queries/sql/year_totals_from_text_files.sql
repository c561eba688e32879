WITH corpus AS (SELECT unnest(regexp_split_to_array(line, '[\r\n]')) AS line FROM bigram_lines),
{{records}},
{{stop_words}},
ngrams AS (FROM records),
stop AS (FROM english_stop),
{{clean}}
SELECT year, n_records, occurrences, coalesce(kept, 0) AS clean_occurrences
FROM (SELECT year, count(*) AS n_records, sum(occurrences)::BIGINT AS occurrences FROM records GROUP BY year)
LEFT JOIN (SELECT year, sum(occurrences)::BIGINT AS kept FROM clean GROUP BY year) USING (year)
