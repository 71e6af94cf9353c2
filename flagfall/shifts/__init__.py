"""Taxi shifts: trip validation, sessionization and shift analytics."""
