"""Data quality checks and impact metrics for the source tables."""
