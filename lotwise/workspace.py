"""Persist intermediate results to the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            not current_dir
            or urlsplit(configured_dir).path.rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotwise-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for temporary job output."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as Parquet: much smaller than a checkpoint for many narrow rows, and allows column pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
