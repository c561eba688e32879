WITH {{main}}
SELECT decade, w1, w2, npmi FROM tested WHERE passes_absolute
