WITH corpus AS (SELECT DISTINCT record_id, line FROM bigram_lines),
{{records}}
SELECT year, count(*) AS n_records, sum(occurrences)::BIGINT AS occurrences FROM records GROUP BY year
