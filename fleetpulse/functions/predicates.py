"""Row predicates over flattened report columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only spelling of the activity flag that marks an active vehicle.  The feed
# also carries "FALSE", "True" and nulls; those never count as active.
ACTIVE_FLAG = "false"
INACTIVE_FLAG = "true"

# Compass sector that counts as heading north, in degrees, both ends inclusive.
NORTH_SECTOR = (315.0, 45.0)


def is_active(flag: str = "isinactive", vehicle: str = "id", time: str = "lastupdate") -> Column:
    """An active report with a vehicle key and a report time."""
    return (F.col(flag) == F.lit(ACTIVE_FLAG)) & F.col(vehicle).isNotNull() & F.col(time).isNotNull()


def is_inactive(flag: str = "isinactive", vehicle: str = "id", time: str = "lastupdate") -> Column:
    """An explicitly inactive report (flag exactly "true") with key and time."""
    return (F.col(flag) == F.lit(INACTIVE_FLAG)) & F.col(vehicle).isNotNull() & F.col(time).isNotNull()


def in_compass_sector(bearing: Column | str, start: float, end: float) -> Column:
    """Bearing inside the clockwise sector [start, end]; the sector may wrap through 0/360.

    Values outside [0, 360] (such as -1 for "unknown") never qualify.  No modulo is
    applied, because that would turn -1 into 359.
    """
    b = F.col(bearing) if isinstance(bearing, str) else bearing
    if start <= end:
        return b.between(start, end)
    return b.between(F.lit(start), F.lit(360.0)) | b.between(F.lit(0.0), F.lit(end))


def heads_north(bearing: Column | str = "bearing", sector: tuple[float, float] = NORTH_SECTOR) -> Column:
    """Heading inside the northern sector (315 to 360 or 0 to 45 degrees by default)."""
    return in_compass_sector(bearing, sector[0], sector[1])


def is_delayed(delay: Column | str = "delay") -> Column:
    """Strictly positive delay; a null delay is not delayed."""
    d = F.col(delay) if isinstance(delay, str) else delay
    return d > 0
