WITH {{main}}
SELECT record_id, shard, CASE WHEN reason = 'bad_year' THEN 'year' ELSE 'occurrences' END AS bad_field,
  CASE WHEN reason = 'bad_year' THEN fields[2] ELSE fields[3] END AS bad_value
FROM line_fates WHERE reason IN ('bad_year', 'bad_count') AND word_fate = 'clean'
