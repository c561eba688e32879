WITH {{main}}
SELECT decade, rank::INTEGER AS rank, w1 || ' ' || w2 || ' - NPMI: ' || printf('%.6f', round(npmi, 6) + 0.0) AS line
FROM collocations WHERE rank <= 10
UNION ALL SELECT DISTINCT decade, 0, 'Decade: ' || decade FROM collocations
