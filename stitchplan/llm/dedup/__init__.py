"""Exact deduplication, and near-duplicate detection for texts and embeddings."""
