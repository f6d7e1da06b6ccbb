"""Column expressions shared by batch and streaming jobs, using only Spark built-in functions."""
