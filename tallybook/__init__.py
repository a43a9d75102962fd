"""Spark pipelines for account journals, their change streams and derived tables."""

__version__ = "0.1.0"
