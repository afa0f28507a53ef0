"""Column expressions: native Spark expressions applied to whole tables."""
