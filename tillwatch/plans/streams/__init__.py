"""Streaming jobs that run on a replay of retained messages."""
