"""Trip table layouts, Parquet and JDBC input/output, bronze ingestion, prediction log."""
