"""Spark SQL expression helpers shared across jobs."""
