WITH {{main}}
SELECT decade, rank::INTEGER AS rank, w1, w2, npmi FROM collocations WHERE rank <= 10
