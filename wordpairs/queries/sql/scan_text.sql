SELECT unnest(regexp_split_to_array(line || chr(10), '\r\n|\r|\n')[:-2]) AS line FROM bigram_lines
