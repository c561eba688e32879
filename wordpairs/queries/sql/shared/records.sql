-- From the raw lines of `corpus` to `records`.
split_lines AS (
  SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS fields, string_split(rtrim(fields[1], ' '), ' ') AS words
  FROM corpus),
judged_lines AS (
  SELECT *, words[1] AS w1, words[2] AS w2,
    CASE WHEN line IS NULL THEN 'null_line'
         WHEN len(fields) < 3 THEN 'few_fields'
         WHEN len(words) <> 2 THEN 'not_two_words'
         WHEN NOT regexp_full_match(fields[2], '[0-9]{1,4}') THEN 'bad_year'
         WHEN NOT regexp_full_match(fields[3], '[0-9]{1,18}') THEN 'bad_count' END AS reason
  FROM split_lines),
records AS (
  SELECT *, TRY_CAST(fields[2] AS INTEGER) AS year, TRY_CAST(fields[3] AS BIGINT) AS occurrences
  FROM judged_lines WHERE reason IS NULL)
