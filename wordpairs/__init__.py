"""Extract collocations per decade from a large corpus with Apache Spark."""
