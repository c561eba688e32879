WITH {{main}}
SELECT c.decade, w1, w2, c12, npmi, word AS whole_word, w.c1 + w.c2 AS whole_count
FROM collocations AS c JOIN word_totals AS w ON w.decade = c.decade AND word = w1 || w2
WHERE whole_count > c12
