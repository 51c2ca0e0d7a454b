"""Column-to-Column helpers built from Spark's own expressions."""
