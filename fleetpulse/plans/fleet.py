"""The fleet's current state and the questions asked of it.

Input is a DataFrame of **active** reports with flat columns (``id``,
``lastupdate`` and whichever attribute fields a query reads).  "Now" is, by
default, the newest active report time in the data, taken as a scalar subquery
so the plan stays lazy; an explicit ``as_of`` (epoch ms) replaces it.

Ordering rules are part of the meaning:

* inactive reports are removed before "newest" is taken, so a vehicle that turns
  inactive keeps its last active state;
* ``most_delayed`` filters on delay after taking the newest report, so a vehicle
  that caught up disappears; ``recently_delayed`` filters before, so it stays with
  the time of its last delayed report;
* ``avg_report_interval`` picks its vehicles before it subtracts; a vehicle with a
  single report keeps its place and adds no gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.predicates import NORTH_SECTOR, heads_north, is_delayed
from fleetpulse.operators.latest import last_seen, latest_by, newest_time
from fleetpulse.operators.sequence import newest_two
from fleetpulse.operators.topk import top_k, top_k_per_group

# Trailing horizon of "recent" reports, in milliseconds (three minutes).
HORIZON_MS = 180_000
# Vehicle type code of a train.
TRAIN_VTYPE = 5


def data_now(df: DataFrame, time: str = "lastupdate") -> Column:
    """The newest ``time`` in ``df`` as a scalar-subquery column (null for no rows)."""
    return df.agg(F.max(time)).scalar()


def clock_now() -> Column:
    """The wall clock as epoch milliseconds, fixed once per query execution."""
    return F.unix_millis(F.current_timestamp())


def _anchor(df: DataFrame, as_of: int | Column | None, time: str = "lastupdate") -> Column:
    """"Now" for a horizon: the data's newest time, a fixed epoch-ms value, or a column
    such as ``clock_now()``."""
    if as_of is None:
        return data_now(df, time)
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("bigint")


def _within(active: DataFrame, horizon_ms: int) -> DataFrame:
    """Reports less than ``horizon_ms`` older than the newest one.

    A vehicle with any report in the horizon has its newest one there too, so states
    of recent vehicles need no older report.
    """
    return active.where(F.col("lastupdate") > data_now(active) - F.lit(horizon_ms))


# ---------------------------------------------------------------- per-vehicle states

def current_delay(active: DataFrame) -> DataFrame:
    """Per vehicle: newest time and the delay of that report (ties: largest delay)."""
    return latest_by(active, ["id"], ["lastupdate"], ["delay"])


def delay_recency(active: DataFrame) -> DataFrame:
    """Per vehicle: newest time (``last_seen``) and newest time with a positive delay."""
    return active.groupBy("id").agg(
        F.max("lastupdate").alias("last_seen"),
        F.max(F.when(is_delayed("delay"), F.col("lastupdate"))).alias("last_delayed"),
    )


# ---------------------------------------------------------------- the six questions

def northbound_vehicles(active: DataFrame, sector: tuple[float, float] = NORTH_SECTOR) -> DataFrame:
    """Distinct (id, bearing, lastupdate) of reports heading into the northern sector."""
    return active.where(heads_north("bearing", sector)).select("id", "bearing", "lastupdate").distinct()


def train_last_stop(active: DataFrame, vtype: int = TRAIN_VTYPE) -> DataFrame:
    """Per train: newest report time and the stop of that report (ties: largest stop)."""
    return latest_by(active.where(F.col("vtype") == vtype), ["id"], ["lastupdate"], ["laststopid"])


def most_delayed_of(state: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` of a per-vehicle (id, lastupdate, delay) state by positive delay."""
    return top_k(state.where(is_delayed("delay")).select("id", "lastupdate", "delay"), k,
                 [F.col("delay").desc(), F.col("id").asc()])


def most_delayed(active: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vehicles whose newest delay is largest and positive."""
    return most_delayed_of(current_delay(active), k)


def recently_delayed_of(state: DataFrame, anchor: Column, horizon_ms: int = HORIZON_MS,
                        k: int = 5) -> DataFrame:
    """Top ``k`` of a ``delay_recency`` state by last delayed time inside the horizon."""
    recent = state.where(F.col("last_delayed") > anchor - F.lit(horizon_ms))
    return top_k(recent.select("id", F.col("last_delayed").alias("lastupdate")), k,
                 [F.col("lastupdate").desc(), F.col("id").asc()])


def recently_delayed(active: DataFrame, horizon_ms: int = HORIZON_MS, k: int = 5,
                     as_of: int | Column | None = None) -> DataFrame:
    """The ``k`` vehicles most recently reported delayed within the horizon before now.

    Only reports inside the horizon are aggregated.
    """
    anchor = _anchor(active, as_of)
    recent = active.where(F.col("lastupdate") > anchor - F.lit(horizon_ms))
    return recently_delayed_of(delay_recency(recent), anchor, horizon_ms, k)


def avg_current_delay_of(state: DataFrame, anchor: Column, horizon_ms: int = HORIZON_MS) -> DataFrame:
    """Mean delay of a ``current_delay`` state over vehicles seen inside the horizon."""
    recent = state.where(F.col("lastupdate") > anchor - F.lit(horizon_ms))
    return recent.agg(F.avg("delay").alias("average_delay"))


def avg_current_delay(active: DataFrame, horizon_ms: int = HORIZON_MS,
                      as_of: int | Column | None = None) -> DataFrame:
    """One row: mean current delay over vehicles seen in the horizon, each counted once.

    A vehicle's newest report inside the horizon is its newest report overall whenever
    any of its reports is inside it, so only those inside are aggregated.
    """
    anchor = _anchor(active, as_of)
    recent = active.where(F.col("lastupdate") > anchor - F.lit(horizon_ms))
    return avg_current_delay_of(current_delay(recent), anchor, horizon_ms)


def avg_report_interval_of(two: DataFrame, k: int = 10, order: str = "newest") -> DataFrame:
    """Mean gap over ``k`` vehicles of a ``newest_two`` state, chosen by recency.

    ``order="newest"`` takes the vehicles with the newest reports; ``"oldest"`` takes
    those whose newest report is oldest.
    """
    if order not in ("newest", "oldest"):
        raise ValueError(f"order must be 'newest' or 'oldest', not {order!r}")
    by = F.col("newest").desc() if order == "newest" else F.col("newest").asc()
    chosen = top_k(two, k, [by, F.col("id").asc()])
    gap = (F.col("newest") - F.col("previous")).cast("double")
    return chosen.agg(F.avg(gap).alias("average_time_between_reports"))


def avg_report_interval(active: DataFrame, k: int = 10, order: str = "newest") -> DataFrame:
    """One row: mean time between the last two distinct report times of ``k`` vehicles."""
    return avg_report_interval_of(newest_two(active, "id", "lastupdate"), k, order)


# ---------------------------------------------------------------- fleet state

def latest_vehicle_state(active: DataFrame, fields: list[str]) -> DataFrame:
    """Newest active report per vehicle with ``fields`` (ties: largest ``report_id``)."""
    rest = [f for f in fields if f not in ("id", "lastupdate", "report_id")]
    return latest_by(active, ["id"], ["lastupdate", "report_id"], rest).select(
        "id", "report_id", "lastupdate", *rest)


def vehicle_state_as_of(active: DataFrame, as_of: int, fields: list[str]) -> DataFrame:
    """Per vehicle, its newest active report at or before ``as_of`` (ties: largest report_id)."""
    return latest_vehicle_state(active.where(F.col("lastupdate") <= F.lit(as_of)), fields)


def vehicle_last_seen(active: DataFrame) -> DataFrame:
    """Per vehicle, its newest active report time."""
    return last_seen(active)


def newest_report_time(active: DataFrame) -> DataFrame:
    """One row: the newest active report time (the data's own "now")."""
    return newest_time(active)


def avg_current_delay_by_line(active: DataFrame, horizon_ms: int = HORIZON_MS) -> DataFrame:
    """Per line: vehicles seen in the horizon (by their newest report) and their mean delay."""
    recent = latest_by(_within(active, horizon_ms), ["id"], ["lastupdate"], ["delay", "lineid"])
    return recent.groupBy("lineid").agg(F.count(F.lit(1)).alias("vehicles"),
                                        F.avg("delay").alias("average_delay"))


def active_fleet_by_type(active: DataFrame, horizon_ms: int = HORIZON_MS) -> DataFrame:
    """Vehicles in service now per vehicle type (type of the newest report)."""
    recent = latest_by(_within(active, horizon_ms), ["id"], ["lastupdate"], ["vtype"])
    return recent.groupBy("vtype").agg(F.count(F.lit(1)).alias("vehicles"))


def most_delayed_per_line(active: DataFrame, k: int = 3) -> DataFrame:
    """Per line, the ``k`` vehicles with the largest positive newest delay."""
    state = latest_by(active, ["id"], ["lastupdate"], ["delay", "lineid"])
    late = state.where(is_delayed("delay") & F.col("lineid").isNotNull())
    ranked = top_k_per_group(late, ["lineid"], [F.col("delay").desc(), F.col("id").asc()], k)
    return ranked.select("lineid", F.col("rank").cast("int").alias("rank"), "id", "delay", "lastupdate")


def stale_vehicles(active: DataFrame, silent_min_ms: int = 600_000,
                   silent_max_ms: int = 3_600_000) -> DataFrame:
    """Vehicles whose last active report is between ``silent_max_ms`` and ``silent_min_ms`` old."""
    state = latest_by(_within(active, silent_max_ms), ["id"], ["lastupdate"], ["lineid"])
    now = data_now(active)
    silent = now - F.col("lastupdate")
    return (state.where((silent < F.lit(silent_max_ms)) & (silent >= F.lit(silent_min_ms)))
            .select("id", F.col("lastupdate").alias("last_seen"), silent.alias("silent_ms"), "lineid"))
