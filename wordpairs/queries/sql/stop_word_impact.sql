WITH {{main}},
uses AS (
  SELECT *, regexp_full_match(word, '[a-zA-Z]+') AND regexp_full_match(other, '[a-zA-Z]+')
    AND (other = word OR other NOT IN (FROM stop)) AS would_be_clean
  FROM (SELECT w1 AS word, w2 AS other, occurrences FROM records
        UNION ALL SELECT w2, w1, occurrences FROM records WHERE w1 <> w2))
SELECT word, count(other) AS n_records, coalesce(sum(uses.occurrences), 0)::BIGINT AS occurrences,
  coalesce(sum(uses.occurrences) FILTER (would_be_clean), 0)::BIGINT AS regained
FROM stop LEFT JOIN uses USING (word) GROUP BY word
