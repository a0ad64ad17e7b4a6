"""Structured Streaming jobs. Each `start_*` function starts its queries without blocking."""
