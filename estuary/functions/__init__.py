"""Column expressions built from Spark's own functions, usable in any select."""
