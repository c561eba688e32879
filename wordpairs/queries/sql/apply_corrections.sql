WITH {{main}},
{{corrected}}
SELECT w1, w2, year, occurrences, corrected FROM corrected_counts
