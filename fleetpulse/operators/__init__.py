"""Reusable DataFrame -> DataFrame operators.

* ``latest``    newest row per key with deterministic ties, newest time overall.
* ``topk``      global and per-group top-k with deterministic tie-breaking.
* ``sequence``  per-key ordered operators (previous row, forward fill, newest two
                distinct values) that stay balanced when one key is very hot.
* ``graph``     connected components and breadth-first hop counts by iterated joins.
"""

from fleetpulse.operators.latest import last_seen, latest_by, newest_time
from fleetpulse.operators.sequence import fill_forward, newest_two, with_previous
from fleetpulse.operators.topk import top_k, top_k_per_group

__all__ = [
    "last_seen",
    "latest_by",
    "newest_time",
    "fill_forward",
    "newest_two",
    "with_previous",
    "top_k",
    "top_k_per_group",
]
