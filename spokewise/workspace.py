"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from spokewise.sources.folder import HadoopFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_checkpoint_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory that every cluster node can read and write.

    Only local mode falls back to a temporary directory. On a cluster that directory would be
    local to each node, so a missing setting raises an error.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokewise-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, grouped by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/spokewise-{app_id}/{prefix}-{uuid4().hex}"


def materialise(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared directory as Parquet and read it back.

    This truncates the lineage and tolerates executor loss. Unlike ``checkpoint``, it also gives
    Spark accurate size statistics, so a later join broadcasts the result only if it is small.
    """
    spark = frame.sparkSession
    checkpoint_dir = new_scratch_path(spark, "step")
    frame.write.parquet(checkpoint_dir)
    materialised_df = spark.read.schema(frame.schema).parquet(checkpoint_dir)
    _checkpoint_folders[materialised_df] = checkpoint_dir
    return materialised_df


def release_checkpoints(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialise``. They must not be read again."""
    for df in dfs:
        parent, _, name = _checkpoint_folders.pop(df).rpartition("/")
        HadoopFolder(df.sparkSession, parent).discard(name)


def replace_checkpoint(previous_df: DataFrame | None, next_df: DataFrame) -> DataFrame:
    """Materialise the next iteration's DataFrame and release the previous checkpoint, if any."""
    materialised_df = materialise(next_df)
    if previous_df is not None:
        release_checkpoints(previous_df)
    return materialised_df


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
