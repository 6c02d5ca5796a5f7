"""Session settings and shared work folders.

Jobs that write (landing tables, stream checkpoints, sinks, lineage cuts) keep
their files under the cluster's shared checkpoint folder, the session setting
``spark.checkpoint.dir``.  It is read from the session, never invented: on a
cluster it must name shared storage that survives the loss of an executor.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, also registered with the SparkContext."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage (e.g. an object-store or HDFS folder)")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared checkpoint root; with ``fresh`` a new unique subfolder."""
    path = posixpath.join(checkpoint_root(spark).rstrip("/"), "fleetpulse", *parts)
    if fresh:
        path = posixpath.join(path, uuid.uuid4().hex)
    return path


def recommended_conf(shuffle_partitions: int = 2000) -> dict[str, str]:
    """Settings these jobs are designed for on a large cluster.

    Adaptive execution coalesces small shuffle partitions and splits skewed join
    partitions at run time; the shuffle partition count is an upper bound that AQE
    shrinks.  Session time zone is UTC so calendar buckets are UTC.  The web UI stays
    off; stage and task times come from the event log or ``explain()``.
    """
    return {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
