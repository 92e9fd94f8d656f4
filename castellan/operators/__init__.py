"""DataFrame-level operators that Spark has no single built-in for at scale:
exact global positions, tiles, ranks with ties, dense codes, percentiles and top-k."""
