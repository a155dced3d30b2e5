"""Read-only data quality checks and diagnostics for each zone."""
