"""Data sources and sinks: stored tables, the catalog, databases and synthetic data."""
