"""Column builders: every function here returns a native Spark ``Column``."""
