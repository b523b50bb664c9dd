"""Models trained on historical ERP data."""
