"""Column expressions shared by the operators and queries.

Everything here builds ``pyspark.sql.Column`` objects from built-in functions,
so it stays inside the JVM and whole-stage code generation.
"""

from fleetpulse.functions.predicates import (
    heads_north,
    is_active,
    is_delayed,
    is_inactive,
    in_compass_sector,
)
from fleetpulse.functions.timecols import (
    epoch_ms,
    floor_ms,
    ms_to_date,
    utc_hour,
    utc_hour_of_day,
    ms_to_timestamp,
    variant_epoch_ms,
)
from fleetpulse.functions.geo import haversine_km

__all__ = [
    "heads_north",
    "is_active",
    "is_delayed",
    "is_inactive",
    "in_compass_sector",
    "epoch_ms",
    "floor_ms",
    "ms_to_date",
    "utc_hour",
    "utc_hour_of_day",
    "ms_to_timestamp",
    "variant_epoch_ms",
    "haversine_km",
]
