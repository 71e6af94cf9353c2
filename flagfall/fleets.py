"""Definitions of the yellow and green taxi fleets."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Fleet:
    """A taxi fleet. ``code`` determines its directory, table and vehicle column names."""

    code: str
    colour: str
    default_vehicle: str

    @property
    def vehicle(self) -> str:
        """Name of the vehicle ID column."""
        return self.code

    @property
    def report_label(self) -> str:
        """The fleet's licence class in the monthly report."""
        return self.colour.capitalize()


YELLOW = Fleet("med", "yellow", default_vehicle="Y0000000X")
GREEN = Fleet("shl", "green", default_vehicle="G0000000X")
FLEETS = (YELLOW, GREEN)

# Placeholder licence number that a meter records when no driver is signed on.
DEFAULT_HACK = "00000000"
