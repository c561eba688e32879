"""Models trained on the corpus: word vectors, word classes, clustering, document dating and a collocation classifier."""
