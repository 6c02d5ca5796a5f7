"""Long-running jobs over the live feed, with checkpointed state.

Each job reads a streaming DataFrame of raw feed messages (``msg_id``,
``received_at``, ``value``), decodes it with the batch decoder, keeps at most one
keyed state, and writes through an idempotent sink:

* append-only results go to a file sink (exactly once via its commit log);
* whole-result tables ("complete" output) are written per micro-batch as
  ``batch=<id>`` snapshots by ``foreachBatch``; readers take the newest committed;
* keyed tables updated in place are written as a changelog ``batch_id=<id>`` and
  read back as the newest row per key;
* sequences of a vehicle's reports are summed up per hour of report time, so a late
  report redoes one hour, and readers join the hours.

Anything that depends on "now" or on the whole fleet (horizons, global top-k,
fleet means) runs as a batch step over the state snapshot inside
``foreachBatch``; two streaming aggregates are never stacked.
"""
