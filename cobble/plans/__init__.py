"""Jobs over the input tables.  Each public job takes ``(spark, base_dir)`` and returns a DataFrame."""
