WITH {{main}},
retested AS (
  WITH stop AS (SELECT word FROM stop_words WHERE list_name = 'eng_revised'),
  {{clean}},
  {{mining}}
  FROM tested),
{{changes}},
revised AS (SELECT word FROM stop_words WHERE list_name IN ('eng', 'eng_revised') GROUP BY word HAVING count(*) = 1)
SELECT decade, w1, w2, change, w1 IN (FROM revised) OR w2 IN (FROM revised) AS direct, old_npmi, new_npmi
FROM changes
