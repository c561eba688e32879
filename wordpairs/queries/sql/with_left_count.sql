WITH {{main}}
SELECT decade, w1, w2, c12, c1 FROM totals
