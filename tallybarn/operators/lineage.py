"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallybarn.storage import Storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_checkpoint_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory under ``spark.checkpoint.dir`` that lasts until the application exits."""
    scratch_dir = f"{_get_checkpoint_root(spark)}/tallybarn-{uuid.uuid4().hex}"
    Storage(spark, scratch_dir).make_temporary(scratch_dir)
    return scratch_dir


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back using ``spark``, or its own session by default.

    This truncates the lineage like ``checkpoint()``. Unlike a checkpoint, the table supports column
    pruning and has a known size, which Spark uses to decide whether to broadcast it.
    """
    spark = spark or df.sparkSession
    scratch_dir = create_scratch_dir(spark)
    df.write.parquet(f"{scratch_dir}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    _checkpoint_dirs[materialized_df] = scratch_dir
    return materialized_df


def discard(df: DataFrame) -> None:
    """Delete the files behind a DataFrame returned by :func:`materialize`. It must not be read afterwards.

    This is a no-op for any other DataFrame, so only directories created by this process are ever deleted.
    """
    if scratch_dir := _checkpoint_dirs.pop(df, None):
        Storage(df.sparkSession, scratch_dir).remove_temporary(scratch_dir)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallybarn-"))
    return sc.getCheckpointDir()
