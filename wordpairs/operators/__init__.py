"""DataFrame transformations that turn corpus lines into ranked collocations."""
