"""Column expressions that run inside Spark's JVM (no Python UDFs)."""
