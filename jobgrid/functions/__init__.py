"""Column expressions: the per-row rules, all built from Spark's JVM-side functions."""
