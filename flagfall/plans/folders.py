"""Storage locations of a fleet's files and tables."""

from dataclasses import dataclass

from flagfall.fleets import Fleet


@dataclass(frozen=True)
class FleetFolders:
    """Paths to a fleet's daily trip files, monthly backups and shift table."""

    trips: str
    backups: str
    table: str

    @classmethod
    def under(cls, root: str, fleet: Fleet) -> "FleetFolders":
        """Return the standard layout, in which both fleets share one root folder."""
        prefix = f"{root}/{fleet.code}"
        return cls(f"{prefix}_trips", f"{prefix}_shift_backups", f"{prefix}_shifts")
