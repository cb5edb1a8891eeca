"""Sources and sinks: CSV with the project's null and type rules, ZIP and gzip extracts, Parquet landing."""
