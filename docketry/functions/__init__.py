"""Column expressions. All are native Spark functions, so they run inside generated JVM code."""
