"""DataFrame transformations that are resistant to key skew."""
