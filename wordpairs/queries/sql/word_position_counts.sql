WITH {{main}}
SELECT decade, word, c1, c2, n_followers, n_leaders FROM word_totals
