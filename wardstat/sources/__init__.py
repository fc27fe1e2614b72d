"""Table sources and sinks: Parquet folders, the catalog, CSV and JDBC."""
