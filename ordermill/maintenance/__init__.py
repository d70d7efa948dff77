"""Maintenance jobs that update stored tables as batches arrive. Safe to retry at any point."""
