SELECT line FROM bigram_lines WHERE line IS NOT NULL
