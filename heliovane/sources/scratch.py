"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as tables, so they outlive any executor.
"""

import tempfile
import threading
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from heliovane.session import is_local, tune_for_small_files
from heliovane.sources import folders


class ManagedFolder:
    """A randomly named directory created by this run. The library deletes nothing outside managed directories."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/heliovane-{uuid.uuid4().hex}"
        self._file_system, self._folder = folders.resolve_path(spark, self.path)
        self._file_system.mkdirs(self._folder)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._folder, True)


_run_folders: dict[str, ManagedFolder] = {}
_run_folders_lock = threading.Lock()


def _configured_root(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def _shared_root(spark: SparkSession) -> str:
    if _configured_root(spark) is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="heliovane-"))
    return _configured_root(spark)


def new_scratch_path(spark: SparkSession, name_prefix: str) -> str:
    """Return a unique path inside this run's scratch directory."""
    with _run_folders_lock:
        root = _shared_root(spark)
        if root not in _run_folders:
            _run_folders[root] = ManagedFolder(spark, root)
    return f"{_run_folders[root].path}/{name_prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name_prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage so it is computed only once."""
    spark = df.sparkSession
    path = new_scratch_path(spark, name_prefix)
    with tune_for_small_files(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    df: DataFrame, name_prefix: str, metric: Column
) -> tuple[DataFrame, object]:
    """Like :func:`materialize`, but also return the value of an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, metric.alias("value")), name_prefix
    )
    return materialized_df, observation.get["value"]


def is_managed_scratch(path: str) -> bool:
    """Return whether a path is inside a scratch directory created by this run."""
    return ".." not in path.split("/") and any(
        path.startswith(f"{folder.path}/") for folder in _run_folders.values()
    )


def release_scratch() -> None:
    """Delete this run's scratch directories. DataFrames that read from them become unusable."""
    while _run_folders:
        _run_folders.popitem()[1].remove()
