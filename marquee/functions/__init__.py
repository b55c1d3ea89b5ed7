"""Column expressions: text cleaning, list tokens, bucketing rules and measures."""
