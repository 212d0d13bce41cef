"""Column functions: built-in Spark expressions, usable inside any select."""
