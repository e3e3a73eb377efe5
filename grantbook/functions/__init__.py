"""Column expressions for text, numbers and codes, using only built-in Spark functions (no UDFs)."""
