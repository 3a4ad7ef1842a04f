"""DataFrame-in, DataFrame-out analytics."""
