WITH {{main}}
SELECT decade, w1, w2, c12, n, c1, c2, p, pmi, npmi, fate FROM explained
