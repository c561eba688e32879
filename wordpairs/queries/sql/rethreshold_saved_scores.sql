WITH {{main}},
settings AS (
  SELECT setting_id, TRY_CAST(min_npmi AS DOUBLE) AS min_score, TRY_CAST(rel_min_npmi AS DOUBLE) AS min_share
  FROM run_settings
  WHERE regexp_full_match(min_npmi, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND regexp_full_match(rel_min_npmi, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(min_score) AND isfinite(min_share)),
outcomes AS (
  SELECT setting_id, decade, npmi >= min_score - 1e-12 AS by_score,
    coalesce(rel_npmi >= min_share, npmi > 0) AS by_share
  FROM tested, settings)
SELECT setting_id, decade, count(*) FILTER (by_score) AS n_absolute, count(*) FILTER (by_share) AS n_relative,
  count(*) FILTER (by_score OR by_share) AS n_selected
FROM outcomes GROUP BY ALL
