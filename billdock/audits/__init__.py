"""Read-only data quality checks and reconciliation of extracts and stored tables."""
