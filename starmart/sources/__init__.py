"""Sources and sinks: Parquet tables, delivered CSV text, JDBC and the report store."""
