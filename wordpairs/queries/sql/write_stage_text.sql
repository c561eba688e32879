WITH {{main}}
SELECT concat_ws(' ', decade, w1, w2) || chr(9) || concat_ws(' ', c12, n, c1) AS line FROM totals
