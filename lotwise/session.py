"""Spark session setup for the CLI. The library itself runs on any session."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Delete checkpoint files once the DataFrame that reads them is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single application does not need per-session class loaders, and one micro-batch can compile over 100 classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions (a popular ticker or a huge portfolio), even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, and rows that share a hot key compress far better than the rest.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Holdings are narrow rows that fan out per week, so even a small partition can be expensive to process.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    app_name: str = "lotwise", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `SQL_DEFAULTS` apply unless overridden by `settings` or the deployment config."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key in SQL_DEFAULTS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, SQL_DEFAULTS[key])
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(
    spark: SparkSession, total_size: float, max_per_task: int
) -> int:
    """Return the shuffle partition count, increased if a task's share of `total_size` would exceed `max_per_task`."""
    return max(get_shuffle_partitions(spark), math.ceil(total_size / max_per_task))
