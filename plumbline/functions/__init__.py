"""Column expressions, all composed of Spark built-ins."""
