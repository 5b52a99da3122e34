"""Column expressions for string parsing, timestamp arithmetic and reshaping rows."""
