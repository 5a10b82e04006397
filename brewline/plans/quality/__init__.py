"""Data quality checks for orders."""
