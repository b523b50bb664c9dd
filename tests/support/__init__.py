"""Synthetic ERP data and naive reference implementations for computing expected job output."""
