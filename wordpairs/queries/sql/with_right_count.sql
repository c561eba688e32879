WITH {{main}}
SELECT decade, w1, w2, c12, c2 FROM totals
