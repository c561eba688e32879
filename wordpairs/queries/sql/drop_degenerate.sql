WITH {{main}}
SELECT decade, w1, w2, c12, n, c1, c2 FROM explained
WHERE npmi IS NOT NULL AND c12::HUGEINT * n <> c1::HUGEINT * c2
