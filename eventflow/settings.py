"""Session settings recommended for running the jobs at scale.

The library never changes a session's configuration; these are for whoever
builds the session (spark-submit ``--conf`` flags, or ``SparkSession.builder``).
"""

from __future__ import annotations

# Settings for a large cluster reading tens of terabytes per run.
CLUSTER_SETTINGS = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # ones, and turn joins with a small side into broadcasts.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Start wide enough that a 100 TB shuffle stays near the advisory size per
    # partition; AQE coalesces it down for smaller inputs.
    "spark.sql.shuffle.partitions": "20000",
    # Input splits of 256 MB keep scan tasks in the tens of seconds.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming dedup state on local disk per executor, with changelog
    # checkpoints, instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Dates are computed in UTC regardless, but printed timestamps read best in UTC too.
    "spark.sql.session.timeZone": "UTC",
}
