"""Session settings suited to running the jobs on a cluster.

The library never changes a running session; these settings are applied by
whoever builds the session.  Shuffle partitions are sized from the input so
each shuffle partition holds about ``partition_bytes``.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

DEFAULT_PARTITION_BYTES = 256 * 1024 * 1024

CLUSTER_SETTINGS = {
    # Re-plan at stage boundaries: coalesce small shuffles, split skewed join
    # partitions, turn joins with a small side into broadcasts after measuring it.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state for the keep-best stream can be as large as the cleaned table.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def shuffle_partitions(input_bytes: int, partition_bytes: int = DEFAULT_PARTITION_BYTES) -> int:
    """Shuffle partitions so that each holds about ``partition_bytes`` of input."""
    return max(1, math.ceil(input_bytes / partition_bytes))


def cluster_builder(app_name: str, input_bytes: int, checkpoint_dir: str,
                    partition_bytes: int = DEFAULT_PARTITION_BYTES) -> SparkSession.Builder:
    """A session builder with the settings above; ``checkpoint_dir`` must be shared storage."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    size = str(partition_bytes)
    return (builder
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions(input_bytes, partition_bytes)))
            .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
            .config("spark.sql.files.maxPartitionBytes", size)
            .config("spark.checkpoint.dir", checkpoint_dir))
