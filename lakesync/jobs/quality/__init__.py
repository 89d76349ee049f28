"""Pre-load data quality checks that span multiple tables."""
