WITH {{main}}
SELECT shard, fate, count(*) AS n_lines,
  (sum(TRY_CAST(fields[3] AS BIGINT)) FILTER (reason IS NULL))::BIGINT AS occurrences
FROM line_fates GROUP BY ALL
