"""I/O for CSV, Parquet, versioned tables and the shared scratch directory."""
