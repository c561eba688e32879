WITH {{main}},
{{corrected}},
retested AS (
  WITH ngrams AS (FROM corrected_counts),
  {{clean}},
  {{mining}}
  FROM tested),
{{changes}}
FROM changes
