WITH {{main}}
SELECT label, decade, w1, w2, npmi FROM pair_reviews LEFT JOIN scores USING (decade, w1, w2)
