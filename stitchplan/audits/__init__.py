"""Data quality checks on the source data and the planning results."""
