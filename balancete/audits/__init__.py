"""Data quality checks for incomplete, inconsistent or suspicious ledger and registry data."""
