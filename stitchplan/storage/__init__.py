"""Storage for intermediate and persistent results. Files are never deleted or overwritten."""
