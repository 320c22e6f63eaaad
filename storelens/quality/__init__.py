"""Data quality checks and reports for feeds and tables."""
