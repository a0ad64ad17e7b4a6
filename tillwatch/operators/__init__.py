"""DataFrame transformations.

`skew`, `slices`, `ordered`, `percentiles` and `components` are generic utilities that handle data
skew by spreading hot keys across tasks. The other modules contain payment-specific logic.
"""
