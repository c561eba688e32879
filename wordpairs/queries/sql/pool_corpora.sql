WITH {{main}},
{{both_corpora}},
pooled AS (
  WITH clean AS (SELECT *, c12_main + c12_fiction AS occurrences FROM both_corpora),
  {{mining}}
  FROM collocations)
SELECT decade, w1, w2, c12_main, c12_fiction, npmi FROM pooled JOIN both_corpora USING (decade, w1, w2)
