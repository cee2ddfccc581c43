"""DataFrame operators: cleaning, ordering, value distributions, encoding, moments and sampling."""
