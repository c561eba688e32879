WITH {{main}}
SELECT row_number() OVER (ORDER BY decade, rank) AS position, decade, w1, w2, npmi FROM collocations
