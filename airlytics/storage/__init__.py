"""Storage layer: catalog tables, versioned Parquet folders and export files."""
