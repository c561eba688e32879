WITH {{main}}
SELECT decade, w1, w2, npmi, rank FROM collocations
