WITH {{main}}
SELECT decade, w1, w2, npmi, npmi_sum, rel_npmi FROM tested
