"""What passengers meet: waits when changing lines, how far they get, and when the next vehicle comes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.nearest import with_time_of_other
from fleetpulse.operators.sequence import BUCKET, fill_forward, split_hot_keys, with_previous
from fleetpulse.plans.stops import MAX_HOP_MS, busiest_stop, consecutive_arrivals
from fleetpulse.session import checkpoint_root

# Longest time after a departure at which a change still counts as just missed.
JUST_MISSED_MS = 120_000
# A vehicle is in service if it reported within this time before the newest report.
IN_SERVICE_MS = 180_000
# Part of a vehicle's journey that one round of the reachability search follows to its end.
JOURNEY_PART_MS = 3_600_000


def connection_waits(arrivals: DataFrame) -> DataFrame:
    """Per stop and ordered pair of lines: how long passengers wait for the next vehicle of the other line.

    Every arrival of ``from_lineid`` is a change; its connection is the earliest arrival of ``to_lineid`` by
    another vehicle at the same time or later.  ``just_missed`` counts the changes that such a vehicle left at most
    ``JUST_MISSED_MS`` before.  An arrival meets each other line of its stop once, never all its arrivals.
    """
    checkpoint_root(arrivals.sparkSession)
    at_stop = arrivals.where(F.col("lineid").isNotNull()).select("id", "arrived_at", "laststopid", "lineid").checkpoint()
    lines = at_stop.select("laststopid", F.col("lineid").alias("to_lineid")).distinct()
    changes = at_stop.join(lines, "laststopid").where(F.col("lineid") != F.col("to_lineid"))
    others = at_stop.withColumnRenamed("lineid", "to_lineid")
    place = ["laststopid", "to_lineid"]
    changes = with_time_of_other(changes, others, place, "id", "arrived_at", "next_at", later=True)
    changes = with_time_of_other(changes, others, place, "id", "arrived_at", "missed_at", later=False)
    missed = F.col("arrived_at") - F.col("missed_at") <= JUST_MISSED_MS
    return changes.groupBy(F.col("laststopid").alias("stopid"), F.col("lineid").alias("from_lineid"), "to_lineid").agg(
        F.count(F.lit(1)).alias("changes"), F.count("next_at").alias("connected"),
        F.median(F.col("next_at") - F.col("arrived_at")).alias("median_wait_ms"),
        F.count(F.when(missed, 1)).alias("just_missed"))


def rides(arrivals: DataFrame, start_ms: int, max_hop_ms: int = MAX_HOP_MS) -> DataFrame:
    """Hops that a passenger can take from ``start_ms`` on, each with the journey part it belongs to.

    A journey is an unbroken sequence of one vehicle's rides.  Columns: id, journey, part, from_stop,
    departed_at and ``reaches``, which holds the arrival (at, stop, lineid) and orders the rides of a part.
    """
    order = ["arrived_at", "laststopid", "lineid"]
    seq = consecutive_arrivals(arrivals)
    goes_on = (F.col("lineid") == F.col("prev_lineid")) & (F.col("arrived_at") - F.col("prev_arrived_at") <= max_hop_ms)
    seq = seq.withColumn("_first", F.when(~F.coalesce(goes_on, F.lit(False)), F.struct(*order)))
    return (fill_forward(seq, ["id"], order, "arrived_at", "_first", "journey")
            .where(F.col("_first").isNull() & (F.col("prev_arrived_at") >= start_ms))
            .select("id", "journey", F.floor(F.col("prev_arrived_at") / F.lit(JOURNEY_PART_MS)).alias("part"),
                    F.col("prev_laststopid").alias("from_stop"), F.col("prev_arrived_at").alias("departed_at"),
                    F.struct(F.col("arrived_at").alias("at"), F.col("laststopid").alias("stop"), "lineid").alias("reaches")))


def earliest_arrivals(arrivals: DataFrame, start_ms: int) -> DataFrame:
    """The earliest time at which a passenger who is at the busiest stop at ``start_ms`` can reach each stop.

    Every round boards all vehicles that can be caught at the stops reached earlier than before, and follows
    them to the end of their journey part, so there are about as many rounds as changes of vehicle and hours.
    """
    checkpoint_root(arrivals.sparkSession)
    service = rides(arrivals, start_ms).checkpoint()
    reached = busiest_stop(arrivals).select(F.col("v").alias("stopid"), F.lit(start_ms).cast("long").alias("reached_at")).checkpoint()
    newly = reached
    journey = ["id", "journey", "part"]

    def earliest(rounds: DataFrame) -> DataFrame:
        return rounds.groupBy("stopid").agg(F.min("reached_at").alias("reached_at"))

    while not newly.isEmpty():
        boarded = (service.join(newly, (F.col("from_stop") == F.col("stopid")) & (F.col("departed_at") >= F.col("reached_at")))
                   .groupBy(*journey).agg(F.min("reaches").alias("_from")))
        found = (service.join(boarded, journey).where(F.col("reaches") >= F.col("_from"))
                 .groupBy(F.col("reaches.stop").alias("stopid")).agg(F.min("reaches.at").alias("_at")))
        newly = (found.join(earliest(reached), "stopid", "left").where(F.col("reached_at").isNull() | (F.col("_at") < F.col("reached_at")))
                 .select("stopid", F.col("_at").alias("reached_at")).checkpoint())
        # Every round is checkpointed, so the union of them keeps a shallow lineage.
        reached = reached.union(newly)
    return earliest(reached)


_ENTRY = ["lastupdate", "routeid", "finalstopid", "laststopid"]


def _entries(active: DataFrame) -> DataFrame:
    known = active.select("id", *_ENTRY)
    return known.where(F.col("routeid").isNotNull() & F.col("finalstopid").isNotNull() & F.col("laststopid").isNotNull())


def run_arrivals(active: DataFrame) -> DataFrame:
    """Arrivals of vehicles with their route and terminus; a change of either is an arrival, too."""
    seq = with_previous(split_hot_keys(_entries(active), ["id"], "lastupdate"), ["id"], _ENTRY, _ENTRY[1:], "lastupdate", distinct=True)
    same = F.lit(True)
    for c in _ENTRY[1:]:
        same = same & (F.col(c) == F.col(f"prev_{c}"))
    return seq.where(~F.coalesce(same, F.lit(False))).select("id", *_ENTRY, BUCKET)


def usual_next_stops(past: DataFrame, max_hop_ms: int = MAX_HOP_MS) -> DataFrame:
    """Per route and terminus, ``links``: from each stop to where most hops lead, with their median time in ms."""
    seq = with_previous(run_arrivals(past), ["id"], _ENTRY, _ENTRY, "lastupdate")
    took = F.col("lastupdate") - F.col("prev_lastupdate")
    hops = seq.where((F.col("routeid") == F.col("prev_routeid")) & (F.col("finalstopid") == F.col("prev_finalstopid")) & (took <= max_hop_ms))
    run = ["routeid", "finalstopid"]
    return (hops.groupBy(*run, F.col("prev_laststopid").alias("stop"), F.col("laststopid").alias("next"))
            .agg(F.count(F.lit(1)).alias("hops"), F.median(took).alias("ms"))
            .groupBy(*run, "stop").agg(F.min(F.struct((-F.col("hops")).alias("rank"), "next", "ms")).alias("to"))
            # One entry per stop of a route, so a map stays small however many hops there are.
            .groupBy(*run).agg(F.map_from_entries(F.collect_list(F.struct("stop", F.struct("to.next", "to.ms")))).alias("links")))


# From the last stop along the links, until the terminus, a stop without a link or one that repeats.
_STOPS_AHEAD = """
aggregate(
  sequence(1, size(links)),
  named_struct('stop', laststopid, 'ms', 0D, 'path', cast(array() AS array<struct<stop: int, ms: double>>)),
  (s, i) -> CASE
    WHEN s.stop = finalstopid OR try_element_at(links, s.stop) IS NULL OR links[s.stop].next = laststopid
         OR exists(s.path, p -> p.stop = links[s.stop].next) THEN s
    ELSE named_struct('stop', links[s.stop].next, 'ms', s.ms + links[s.stop].ms,
                      'path', concat(s.path, array(named_struct('stop', links[s.stop].next, 'ms', s.ms + links[s.stop].ms))))
  END,
  s -> s.path)
"""


def arrival_board(active: DataFrame, past: DataFrame) -> DataFrame:
    """When each vehicle in service will reach the stops ahead of it: id, stopid, routeid, expected_at.

    The way and the times come from ``past`` reports of the same route and terminus.  A vehicle whose
    route has no past hops is left out.
    """
    newest = _entries(active).groupBy("id").agg(F.max("lastupdate").alias("_seen"))
    in_service = newest.where(F.col("_seen") > newest.agg(F.max("_seen")).scalar() - IN_SERVICE_MS).select("id")
    last = (run_arrivals(active).groupBy("id").agg(F.max(F.struct(*_ENTRY)).alias("_last")).join(in_service, "id")
            .select("id", "_last.*"))
    return (last.join(usual_next_stops(past), ["routeid", "finalstopid"])
            .select("id", "routeid", "lastupdate", F.explode(F.expr(_STOPS_AHEAD)).alias("_ahead"))
            .select("id", F.col("_ahead.stop").alias("stopid"), "routeid",
                    F.floor(F.col("lastupdate") + F.col("_ahead.ms")).cast("long").alias("expected_at")))
