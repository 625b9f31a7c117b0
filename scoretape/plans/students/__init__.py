"""Reports, data quality checks and models for exam results."""
