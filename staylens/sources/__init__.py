"""Sources and sinks: Parquet and CSV readers, table and choice-list writers."""
