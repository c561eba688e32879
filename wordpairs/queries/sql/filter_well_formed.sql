WITH {{main}}
SELECT line FROM split_lines WHERE len(fields) >= 3 AND len(words) = 2
