"""SparkSession setup for the CLI and tests. Jobs can also run on any other session."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries keep one state row per store-week. Use RocksDB so that state need not fit in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Window functions and model scoring cost far more per byte than a scan, so keep even small shuffles parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Jobs run many short queries, so planning overhead matters: reuse generated code and keep plan descriptions short.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode has no cluster configuration to size the JVM or set the shuffle partition count.
LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.driver.memory": "6g",
    "spark.driver.defaultJavaOptions": " ".join(
        [
            "-XX:+IgnoreUnrecognizedVMOptions",
            "-XX:+UseParallelGC",
            "-XX:+UseTransparentHugePages",
            "-XX:MetaspaceSize=512m",
            "-XX:ReservedCodeCacheSize=512m",
        ]
    ),
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    local_conf = LOCAL_DEFAULTS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("tillcast").config(
        map={**DEFAULTS, **local_conf, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
