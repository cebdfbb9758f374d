"""Encrypt sensitive columns in large tables with Spark, with cell-level auditing."""

__version__ = "0.1.0"
