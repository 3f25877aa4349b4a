"""Column expressions for sampling, dates and device IDs, using only built-in Spark functions."""
