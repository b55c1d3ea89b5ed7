"""DataFrame-to-DataFrame operators: cleaning, dense keys, dimensions, quality checks, graphs."""
