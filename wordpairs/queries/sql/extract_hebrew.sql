WITH {{hebrew}}
SELECT decade, w1, w2, npmi FROM collocations
