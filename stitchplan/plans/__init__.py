"""End-to-end planning runs and their outputs: run folders, reports, exports and history tables."""
