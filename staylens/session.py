"""Session settings that suit the rental jobs at any scale."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, ANSI casts, adaptive execution
# that coalesces small shuffle partitions and splits skewed ones (the hot
# listing of reviews, the hot host of listings), partitions sized for spill-free
# tasks, and a RocksDB state store so streaming dedup state can outgrow memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "staylens", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``.

    On a cluster, also set ``spark.sql.shuffle.partitions`` to a few times the
    total cores (adaptive execution merges what turns out small) and
    ``spark.checkpoint.dir`` to shared storage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
