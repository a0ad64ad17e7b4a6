"""Payment monitoring on Spark: route, archive, aggregate and analyze payment events."""

__version__ = "0.1.0"
