"""Spark jobs for an image classifier's data: collection, catalog, scoring, training and monitoring."""

__version__ = "0.1.0"
