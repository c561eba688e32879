WITH {{main}}
SELECT review_id, label, decade, w1, w2, npmi, coalesce(selected, false) AS selected
FROM pair_reviews LEFT JOIN tested USING (decade, w1, w2)
