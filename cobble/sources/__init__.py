"""Sources: typed ingest of raw line tables and delimited files."""
