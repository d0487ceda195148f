"""Recommended Spark session configuration and library-specific settings.

These settings only affect execution; the jobs produce the same results in any session.
"""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

ROWS_PER_TASK_CONF = "spark.flatledger.rowsPerTask"
BROADCAST_BYTES_CONF = "spark.flatledger.broadcastBytes"
WHOLE_FILE_BYTES_CONF = "spark.flatledger.wholeFileBytes"
STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Like the library's own joins, automatic broadcasts should use runtime sizes rather than planner estimates.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Above 2,000 partitions Spark averages block sizes, which would hide skew from adaptive execution.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds every capture ID and is too large for the JVM heap.
    STATE_STORE_PROVIDER_CONF: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "flatledger", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` override `spark-submit` options, which override the recommended settings."""
    overrides = list((settings or {}).items())
    # Settings from `spark-submit` and `spark-defaults.conf` are only visible once the JVM is connected.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).appName(name).getOrCreate()


def local_settings(cores: int, memory: str = "4g") -> dict[str, str]:
    """Return `build_session` settings for local mode, where inputs are small and fixed overhead dominates."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def full_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that should use the whole cluster regardless of data size."""
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as a hot key and split across several tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "250000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(32 * 1024 * 1024)))


def whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a CSV file read as a single value. Larger files are read in blocks."""
    return int(spark.conf.get(WHOLE_FILE_BYTES_CONF, str(16 * 1024 * 1024)))
