"""Graph traversal by iterated DataFrame joins.

Graphs here are edge DataFrames (``src``, ``dst``).  Each round is a join and an
aggregate, so vertices and edges stay distributed; lineage is cut every round
with a reliable ``checkpoint()`` in the session's shared checkpoint folder, which
survives the loss of an executor.  The number of rounds is logarithmic in the
component diameter for components (label propagation with pointer jumping) and
equal to the eccentricity of the source for hop counts.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import checkpoint_root


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vertex ``v``: ``component`` = the smallest vertex id of its connected component.

    ``vertices`` has column ``v``; ``edges`` has ``src`` and ``dst`` and is read as
    undirected.  Vertices without edges form their own component.
    """
    checkpoint_root(vertices.sparkSession)
    links = (edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
             .where(F.col("src") != F.col("dst")).distinct().checkpoint())
    labels = vertices.select("v", F.col("v").alias("label")).distinct().checkpoint()
    while True:
        # Smallest label among each vertex's neighbours.
        near = (links.join(labels.select(F.col("v").alias("src"), F.col("label").alias("nl")), "src")
                .groupBy(F.col("dst").alias("v")).agg(F.min("nl").alias("nl")))
        step = (labels.join(near, "v", "left")
                .select("v", F.least("label", F.coalesce("nl", "label")).alias("label")))
        # Pointer jumping: adopt the label of the vertex named by the label.
        hop = step.select(F.col("v").alias("label"), F.col("label").alias("ll"))
        jumped = (step.join(hop, "label", "left")
                  .select("v", F.least("label", F.coalesce("ll", "label")).alias("label")).checkpoint())
        changed = (jumped.join(labels.select("v", F.col("label").alias("old")), "v")
                   .where(F.col("label") != F.col("old")))
        labels = jumped
        if changed.isEmpty():
            break
    return labels.select("v", F.col("label").alias("component"))


def hop_distances(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Fewest directed edges from ``source`` (one row, column ``v``) to every reachable vertex.

    Breadth-first: each round expands the frontier along ``src -> dst`` edges and
    drops vertices already reached.  Returns ``v`` and ``hops`` (0 for the source).
    """
    checkpoint_root(edges.sparkSession)
    arcs = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint()
    reached = source.select("v", F.lit(0).alias("hops")).checkpoint()
    frontier = reached.select("v")
    for h in count(1):
        nxt = (frontier.join(arcs, frontier["v"] == arcs["src"]).select(F.col("dst").alias("v")).distinct()
               .join(reached.select("v"), "v", "left_anti").checkpoint())
        if nxt.isEmpty():
            break
        # Every frontier is checkpointed, so the union of them keeps a shallow lineage.
        reached = reached.unionByName(nxt.select("v", F.lit(h).alias("hops")))
        frontier = nxt
    return reached
