"""Sources and sinks: CSV, JSON and Parquet files, uploaded file contents, and a serving database."""
