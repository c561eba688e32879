"""A small synthetic corpus that exercises every filter, with hand-computed expected results."""

STOP_WORDS = "a and by for in is it of on that the to was with".split()

WELL_FORMED_LINES = [
    "red wine\t1991\t6\t5\t4",
    "red wine\t1999\t2\t2\t1",
    "red wine \t1990\t2",
    "red car\t1995\t2",
    "fast car\t1995\t8",
    "fast food\t1992\t5",
    "white wine\t1993\t3",
    "The wine\t1994\t2",
    # Pruned, but still included in the totals
    "white car\t1990\t1",
    "Hong Kong\t1997\t7",
    # Filtered out during cleaning
    "the wine\t1994\t50",
    "wine of\t1994\t50",
    "café noir\t1994\t9",
    "route 66\t1994\t9",
    " wine\t1995\t9",
    # A decade with a single pair
    "lone pair\t1975\t4",
    # A decade in which the paired words are statistically independent
    "aa xx\t1980\t2",
    "aa yy\t1981\t2",
    "bb xx\t1988\t2",
    "bb yy\t1989\t2",
    # A decade with a negative score sum
    "cold tea\t2001\t2",
    "cold rain\t2002\t1",
    "cold wind\t2003\t1",
    "green tea\t2004\t1",
    "mint tea\t2009\t1",
]

MALFORMED_LINES = {
    "solo\t1995\t9": "not_two_words",
    "one two three\t1995\t9": "not_two_words",
    "red  wine\t1995\t9": "not_two_words",
    "red wine\t1995": "few_fields",
    "red wine\t1995\t\t": "few_fields",
    "Hello World": "few_fields",
}

LINES = [*WELL_FORMED_LINES, *MALFORMED_LINES]

EXPECTED_SCORES = [
    (1990, "red", "wine", 0.559711),
    (1990, "fast", "food", 0.528875),
    (1990, "fast", "car", 0.484026),
    (1990, "The", "wine", 0.315692),
    (1990, "white", "wine", 0.252801),
    (1990, "red", "car", -0.187495),
    (2000, "cold", "tea", -0.261860),
]

# Keys selected by thresholds of 0.5 and 0.2, in output order.
EXPECTED_COLLOCATIONS = [
    "1990 red wine",
    "1990 fast food",
    "1990 fast car",
    "2000 cold tea",
]
