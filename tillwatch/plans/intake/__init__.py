"""Parsing and routing of raw messages."""
