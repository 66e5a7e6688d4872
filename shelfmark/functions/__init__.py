"""Column expressions shared across jobs, implemented entirely with Spark's built-in functions."""
