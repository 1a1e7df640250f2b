"""Sources and sinks: raw tables, Parquet folders and JDBC databases."""
