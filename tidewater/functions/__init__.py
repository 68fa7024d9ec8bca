"""Column expressions: the feed line format and user-supplied Python functions."""
