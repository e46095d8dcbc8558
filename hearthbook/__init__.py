"""Hearthbook: record keeping, underwriting and analytics for a home insurer, on Spark."""

__version__ = "0.1.0"
