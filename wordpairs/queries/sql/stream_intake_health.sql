WITH {{main}}
SELECT to_timestamp(floor(epoch(exported_at) / 3600) * 3600) AS hour_start, count(*) AS n_lines,
  count(reason) AS n_rejected, count(*) FILTER (fate IN ('stop_word', 'not_letters')) AS n_filtered,
  count(*) FILTER (fate = 'clean') AS n_clean
FROM line_fates GROUP BY ALL
