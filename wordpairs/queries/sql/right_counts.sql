WITH {{main}}
SELECT DISTINCT decade, w2, c2 FROM totals
