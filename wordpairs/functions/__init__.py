"""Column expressions for line parsing, words and tokens, calendar periods and association measures."""
