"""Storage layer: Parquet tables, lakehouse zones, the run log and watermarks."""
