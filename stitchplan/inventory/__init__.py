"""Inventory jobs: balances, transfers, inspections and available-to-promise quantities."""
