WITH {{pages}},
{{stop_words}},
ngrams AS (SELECT w1, w2, year, 1 AS occurrences FROM places),
stop AS (FROM english_stop),
{{clean}},
{{mining}}
SELECT decade, rank::INTEGER AS rank, w1, w2, c12, npmi FROM collocations WHERE rank <= 10
