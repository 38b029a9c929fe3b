"""Reading inputs and publishing outputs: Parquet tables, CSV files and snapshots."""
