"""Allocate supply to order lines by date: local stock first, then transfers, then purchases."""
