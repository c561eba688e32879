WITH {{main}}
SELECT DISTINCT decade, w1, c1 FROM totals
