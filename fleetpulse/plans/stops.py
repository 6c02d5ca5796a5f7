"""Stops: arrivals, headways, travel times and the network they trace.

An arrival is a report whose last-stop code differs from the vehicle's previous
distinct (time, stop, line) triple, or the vehicle's first triple.  Arrivals feed
headways per (line, stop), travel times between consecutive stops, and a stop
graph whose edges join consecutive arrivals of one vehicle on one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.timecols import utc_hour_of_day
from fleetpulse.operators.graph import connected_components, hop_distances
from fleetpulse.operators.latest import latest_by
from fleetpulse.operators.nearest import with_nearest_other
from fleetpulse.operators.sequence import BUCKET, fill_forward, split_hot_keys, with_previous

# Longest time between two arrivals that still counts as one hop, in ms (30 minutes).
MAX_HOP_MS = 1_800_000

_ARRIVAL_ORDER = ["arrived_at", "laststopid", "lineid"]


def stop_arrivals(active: DataFrame) -> DataFrame:
    """One row per arrival: id, arrived_at, laststopid, lineid."""
    return bucketed_arrivals(active).drop(BUCKET)


def bucketed_arrivals(active: DataFrame) -> DataFrame:
    """``stop_arrivals`` with the time buckets of their vehicles, for ``consecutive_arrivals``."""
    order = ["lastupdate", "laststopid", "lineid"]
    triples = split_hot_keys(active.where(F.col("laststopid").isNotNull()).select("id", *order), ["id"], "lastupdate")
    seq = with_previous(triples, ["id"], order, ["laststopid"], "lastupdate", distinct=True)
    return (seq.where(F.col("prev_laststopid").isNull() | (F.col("laststopid") != F.col("prev_laststopid")))
            .select("id", F.col("lastupdate").alias("arrived_at"), "laststopid", "lineid", BUCKET))


def consecutive_arrivals(arrivals: DataFrame) -> DataFrame:
    """Each arrival with the vehicle's previous arrival (``prev_*`` columns)."""
    return with_previous(arrivals, ["id"], _ARRIVAL_ORDER, _ARRIVAL_ORDER, "arrived_at")


def hourly_stop_changes(triples: DataFrame) -> DataFrame:
    """Of distinct (id, lastupdate, laststopid, lineid) triples, those that change the stop inside their (id, hour)."""
    order = ["lastupdate", "laststopid", "lineid"]
    keys = ["id", "hour"]
    seq = with_previous(split_hot_keys(triples.select(*keys, *order), keys, "lastupdate"), keys, order, ["laststopid"], "lastupdate")
    return seq.where(F.col("prev_laststopid").isNull() | (F.col("laststopid") != F.col("prev_laststopid"))).select(*keys, *order)


def arrivals_with_headways(changes: DataFrame) -> DataFrame:
    """Arrivals from stop changes, each with the time since the one before it at the same line and stop.

    ``headway_ms`` is null for the first arrival there, after one of the same vehicle, and without a line.
    """
    arrivals = stop_arrivals(changes)
    seq = with_previous(split_hot_keys(arrivals, ["lineid", "laststopid"], "arrived_at", null_keys=True), ["lineid", "laststopid"],
                        ["arrived_at", "id"], ["arrived_at", "id"], "arrived_at", null_keys=True)
    other = F.col("lineid").isNotNull() & (F.col("id") != F.col("prev_id"))
    return seq.select("id", "arrived_at", "laststopid", "lineid",
                      F.when(other, F.col("arrived_at") - F.col("prev_arrived_at")).alias("headway_ms"))


def line_headways(arrivals: DataFrame) -> DataFrame:
    """Per (line, stop): arrivals and the gaps between successive arrivals of different vehicles."""
    # The vehicles' buckets don't order a stop's arrivals; plain ones do, and no stop is hot.
    on_line = arrivals.where(F.col("lineid").isNotNull()).select("id", *_ARRIVAL_ORDER)
    seq = with_previous(on_line, ["lineid", "laststopid"], ["arrived_at", "id"], ["arrived_at", "id"], "arrived_at")
    headway = F.when(F.col("prev_id").isNotNull() & (F.col("id") != F.col("prev_id")),
                     F.col("arrived_at") - F.col("prev_arrived_at"))
    return seq.groupBy("lineid", "laststopid").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count(headway).alias("headways"),
        F.avg(headway.cast("double")).alias("avg_headway_ms"),
        F.min(headway).alias("min_headway_ms"), F.max(headway).alias("max_headway_ms"))


def stop_hops(arrivals: DataFrame) -> DataFrame:
    """Consecutive arrivals of one vehicle on the same known line.

    Columns: id, lineid, from_stop, to_stop, travel_ms, departed_at and arrived_at (the
    times of the earlier and the later arrival).
    """
    seq = consecutive_arrivals(arrivals)
    return (seq.where(F.col("lineid").isNotNull() & (F.col("lineid") == F.col("prev_lineid")))
            .select("id", "lineid", F.col("prev_laststopid").alias("from_stop"), F.col("laststopid").alias("to_stop"),
                    (F.col("arrived_at") - F.col("prev_arrived_at")).alias("travel_ms"),
                    F.col("prev_arrived_at").alias("departed_at"), "arrived_at"))


def stop_travel_times(arrivals: DataFrame, max_hop_ms: int = MAX_HOP_MS) -> DataFrame:
    """Per (line, from_stop, to_stop): hops and travel-time statistics, hops up to ``max_hop_ms``."""
    t = F.col("travel_ms")
    return (stop_hops(arrivals).where(t <= max_hop_ms).groupBy("lineid", "from_stop", "to_stop")
            .agg(F.count(F.lit(1)).alias("hops"), F.avg(t.cast("double")).alias("avg_travel_ms"),
                 F.min(t).alias("min_travel_ms"), F.max(t).alias("max_travel_ms")))


def segment_slowdowns(hops: DataFrame, cutoff_ms: int) -> DataFrame:
    """Per (line, from_stop, to_stop, UTC hour of departure): the median travel time of hops
    departing from ``cutoff_ms`` on, against that of the earlier ones.

    Groups without hops of both kinds are left out.  ``slowdown`` is the ratio of the
    medians, null when the usual one is 0.  Exact medians count the hops of each travel
    time, so a busy group holds at most one counter per millisecond up to the longest hop.
    """
    current = F.col("departed_at") >= F.lit(cutoff_ms)
    found = hops.withColumn("hour", utc_hour_of_day("departed_at")).groupBy("lineid", "from_stop", "to_stop", "hour").agg(
        F.count(F.when(current, 1)).alias("current_hops"), F.count(F.when(~current, 1)).alias("usual_hops"),
        F.median(F.when(current, F.col("travel_ms"))).alias("current_ms"),
        F.median(F.when(~current, F.col("travel_ms"))).alias("usual_ms"))
    return (found.where((F.col("current_hops") > 0) & (F.col("usual_hops") > 0))
            .withColumn("slowdown", F.when(F.col("usual_ms") != 0, F.col("current_ms") / F.col("usual_ms"))))


def stop_links(arrivals: DataFrame) -> DataFrame:
    """Distinct directed stop links (src, dst) traced by consecutive arrivals on one line."""
    return stop_hops(arrivals).select(F.col("from_stop").alias("src"), F.col("to_stop").alias("dst")).distinct()


def stop_network_components(arrivals: DataFrame) -> DataFrame:
    """Per stop seen in any arrival: the smallest stop id of its connected group."""
    vertices = arrivals.select(F.col("laststopid").alias("v")).distinct()
    comps = connected_components(vertices, stop_links(arrivals))
    return comps.select(F.col("v").cast("int").alias("stopid"), F.col("component").cast("int").alias("component"))


def busiest_stop(arrivals: DataFrame) -> DataFrame:
    """One row: the stop with the most arrivals (ties: smallest id), as column ``v``."""
    counts = arrivals.groupBy(F.col("laststopid").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("v").asc()).limit(1).select("v")


def stop_hop_distances(arrivals: DataFrame) -> DataFrame:
    """Fewest directed hops from the busiest stop to every stop reachable from it."""
    dist = hop_distances(stop_links(arrivals), busiest_stop(arrivals))
    return dist.select(F.col("v").cast("int").alias("stopid"), F.col("hops").cast("int").alias("hops"))


def delay_growth_by_stop(active: DataFrame, max_hop_ms: int = MAX_HOP_MS) -> DataFrame:
    """Where delay builds up: per (line, from_stop, to_stop), the change of reported delay
    between consecutive arrivals of one vehicle on that line.

    An arrival carries the delay of its report (largest delay among reports at the
    same time and stop).  Hops longer than ``max_hop_ms`` or with an unknown delay at
    either end are left out.  Columns: lineid, from_stop, to_stop, hops,
    avg_delay_change, growing_share (share of hops whose delay grew).
    """
    order = ["lastupdate", "laststopid", "lineid"]
    reports = split_hot_keys(active.where(F.col("laststopid").isNotNull()).select("id", *order, "delay"), ["id"], "lastupdate")
    triples = latest_by(reports, ["id", *order, BUCKET], [], ["delay"])
    seq = with_previous(triples, ["id"], order, ["laststopid"], "lastupdate")
    arrivals = (seq.where(F.col("prev_laststopid").isNull() | (F.col("laststopid") != F.col("prev_laststopid")))
                .select("id", F.col("lastupdate").alias("arrived_at"), "laststopid", "lineid", "delay", BUCKET))
    hops = with_previous(arrivals, ["id"], _ARRIVAL_ORDER, [*_ARRIVAL_ORDER, "delay"], "arrived_at")
    change = F.col("delay") - F.col("prev_delay")
    kept = hops.where(F.col("lineid").isNotNull() & (F.col("lineid") == F.col("prev_lineid"))
                      & (F.col("arrived_at") - F.col("prev_arrived_at") <= max_hop_ms) & change.isNotNull())
    return kept.groupBy("lineid", F.col("prev_laststopid").alias("from_stop"),
                        F.col("laststopid").alias("to_stop")).agg(
        F.count(F.lit(1)).alias("hops"), F.avg(change).alias("avg_delay_change"),
        (F.count(F.when(change > 0, 1)) / F.count(F.lit(1))).alias("growing_share"))


def vehicle_bunching(active: DataFrame, within_ms: int = 120_000, least_stops: int = 3) -> DataFrame:
    """Where a vehicle follows another of its route closely over at least ``least_stops`` stops.

    An arrival's leader is the last other vehicle of the route at that stop, at most ``within_ms`` before.
    A bunch is a maximal sequence of a vehicle's arrivals with one route and one leader: id, leader_id,
    routeid, started_at, ended_at, stops and min_gap_ms, the closest it came.
    """
    order = ["lastupdate", "laststopid", "routeid"]
    known = active.where(F.col("laststopid").isNotNull() & F.col("routeid").isNotNull()).select("id", *order)
    seq = with_previous(split_hot_keys(known, ["id"], "lastupdate"), ["id"], order, ["laststopid", "routeid"], "lastupdate", distinct=True)
    moved = F.col("prev_laststopid").isNull() | (F.col("laststopid") != F.col("prev_laststopid")) | (F.col("routeid") != F.col("prev_routeid"))
    arrivals = with_nearest_other(seq.where(moved).select("id", *order, BUCKET), ["routeid", "laststopid"], "id", "lastupdate",
                                  within_ms, "leader_id", "behind_ms")
    seq = with_previous(arrivals, ["id"], order, ["routeid", "leader_id"], "lastupdate")
    goes_on = F.coalesce((F.col("leader_id") == F.col("prev_leader_id")) & (F.col("routeid") == F.col("prev_routeid")), F.lit(False))
    led = seq.withColumn("first", F.when(~goes_on, F.struct(*order))).where(F.col("leader_id").isNotNull())
    return (fill_forward(led, ["id"], order, "lastupdate", "first", "bunch")
            .groupBy("id", "bunch", "leader_id", "routeid")
            .agg(F.min("lastupdate").alias("started_at"), F.max("lastupdate").alias("ended_at"),
                 F.count(F.lit(1)).alias("stops"), F.min("behind_ms").alias("min_gap_ms"))
            .where(F.col("stops") >= least_stops)
            .select("id", "started_at", "leader_id", "routeid", "ended_at", "stops", "min_gap_ms"))
