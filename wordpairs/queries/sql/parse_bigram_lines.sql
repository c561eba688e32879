WITH {{main}}
SELECT record_id, w1, w2, year, occurrences FROM records
