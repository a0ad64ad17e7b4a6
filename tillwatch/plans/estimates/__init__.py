"""Approximate queries and machine learning models."""
