"""Column expressions: pure functions from Columns to a Column, all Spark built-ins."""
