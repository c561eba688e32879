WITH {{main}}
SELECT decade, w1, w2, c12, n FROM totals
