"""Session helpers. No result depends on the session's time zone or ANSI mode."""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import RDD, SparkContext
from pyspark.sql import DataFrame, SparkSession

Built = TypeVar("Built")

ROWS_PER_TASK = 1_000_000

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def build_session(app_name: str) -> SparkSession:
    """Get or create the session for a command-line job. Cluster settings come from ``spark-submit``."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize the column expressions returned by ``build``, per Spark context.

    Each step of building an expression is a JVM call, so a large one can take longer than running a small query.
    """
    cached_build = lru_cache(lambda context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, without overriding any the user has set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def tune_for_small_files(
    spark: SparkSession, many_folders: bool = False
) -> AbstractContextManager[None]:
    """Temporarily tune the session for many small files, avoiding Spark's default of one listing task per file.

    Each read task also handles hundreds of files rather than a few dozen. With ``many_folders``, a
    small write to many directories is not coalesced into a single task.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        ),
        "spark.sql.files.openCostInBytes": "256k",
    }
    if many_folders:
        settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "16k"
    return preferring(spark, settings)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with SQL setting overrides that don't affect the original session."""
    # Creating a session rebinds RDD.toDF, which must stay bound to the caller's session.
    original_to_df = RDD.toDF
    session = spark.newSession()
    RDD.toDF = original_to_df
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    number, unit = re.search(r"(\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def with_max_split_bytes(spark: SparkSession, n_bytes: int) -> SparkSession:
    """Return a session with input splits capped at ``n_bytes``, cloning ``spark`` if needed.

    Splits are computed at query execution, which may be long after a :func:`preferring` block has exited.
    """
    if _get_conf_bytes(spark, _MAX_PARTITION_BYTES_KEY) <= n_bytes:
        return spark
    return clone_session(spark, {_MAX_PARTITION_BYTES_KEY: str(n_bytes)})


def with_max_task_bytes(spark: SparkSession, n_bytes: int) -> SparkSession:
    """Clone ``spark``, limiting input splits, coalesced shuffle partitions and output row groups to ``n_bytes``."""
    sizes = {
        key: str(min(_get_conf_bytes(spark, key), n_bytes))
        for key in (_MAX_PARTITION_BYTES_KEY, _ADVISORY_PARTITION_SIZE_KEY)
    }
    return clone_session(spark, {**sizes, "parquet.block.size": str(n_bytes)})


def scale_shuffle_partitions(job_session: SparkSession, n_rows: int) -> None:
    """Raise the shuffle partition count of a job's cloned session as needed to fit ``n_rows`` in memory."""
    key = "spark.sql.shuffle.partitions"
    job_session.conf.set(
        key, max(int(job_session.conf.get(key)), n_rows // ROWS_PER_TASK + 1)
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work that is expensive relative to its input size.

    A cluster may not have all its executors yet, so its shuffle partition count is used as a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(2 * cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def estimate_task_count(df: DataFrame, fan_out: int = 1) -> int:
    """Estimate the tasks needed to fit ``df`` in memory if each row expands to ``fan_out`` rows. Triggers a count."""
    return max(
        get_parallelism(df.sparkSession), df.count() * fan_out // ROWS_PER_TASK + 1
    )
