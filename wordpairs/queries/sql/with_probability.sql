WITH {{main}}
SELECT decade, w1, w2, p FROM explained
