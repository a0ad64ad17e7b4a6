"""Backfills, merges and repairs of stored tables."""
