"""Write CSV exports and Parquet tables, and publish them atomically."""
