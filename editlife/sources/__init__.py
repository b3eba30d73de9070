"""Data sources and sinks: dumps, page XML, Parquet stores and databases."""
