"""Purchasing jobs: delivery expediting, purchase suggestions, and vendor and price analysis."""
