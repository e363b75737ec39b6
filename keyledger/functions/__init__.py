"""Column functions built from Spark's own expressions (no Python UDFs)."""
