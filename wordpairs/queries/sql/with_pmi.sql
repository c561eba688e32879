WITH {{main}}
SELECT decade, w1, w2, pmi FROM explained
