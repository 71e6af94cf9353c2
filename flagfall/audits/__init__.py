"""Data quality checks for trip feed errors that would distort shifts and indicators."""
