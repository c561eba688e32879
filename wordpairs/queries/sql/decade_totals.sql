WITH {{main}}
SELECT DISTINCT decade, n FROM totals
