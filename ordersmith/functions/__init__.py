"""Column-level parsers and helpers; every function returns a Spark ``Column``."""
