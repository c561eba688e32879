WITH {{main}}
SELECT 'clean_records' AS stage, count(*) AS n_rows,
  coalesce(sum(strlen(concat_ws(' ', decade, w1, w2))), 0)::BIGINT AS key_bytes FROM clean
UNION ALL
SELECT 'counts' AS stage, count(*) AS n_rows,
  coalesce(sum(strlen(concat_ws(' ', decade, w1, w2))), 0)::BIGINT AS key_bytes FROM counts
UNION ALL
SELECT 'scores' AS stage, count(*) AS n_rows,
  coalesce(sum(strlen(concat_ws(' ', decade, w1, w2))), 0)::BIGINT AS key_bytes FROM scores
UNION ALL
SELECT 'collocations' AS stage, count(*) AS n_rows,
  coalesce(sum(strlen(concat_ws(' ', decade, w1, w2))), 0)::BIGINT AS key_bytes FROM collocations
