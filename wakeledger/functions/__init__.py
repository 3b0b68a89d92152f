"""Column expressions composed of Spark built-in functions. None of them runs Python per row."""
