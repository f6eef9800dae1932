"""DataFrame transformations. Each one processes all tokens at once."""
