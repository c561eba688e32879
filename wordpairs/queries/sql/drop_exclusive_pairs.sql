WITH {{main}}
SELECT decade, w1, w2, c12, n, c1, c2 FROM totals WHERE NOT (c12 = c1 AND c12 = c2)
