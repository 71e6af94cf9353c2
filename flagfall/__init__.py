"""Shifts, monthly indicators and data quality checks for taxi and for-hire trips, on Spark."""

__version__ = "0.1.0"
