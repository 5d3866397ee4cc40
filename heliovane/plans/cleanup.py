"""Identify old landing files whose lines are all archived in history."""

from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.functions.json_fields import is_blank
from heliovane.plans.archive import list_landing_files
from heliovane.schemas import SITE
from heliovane.sources.history import read_history
from heliovane.sources.lake import Lake
from heliovane.sources.listing import (
    read_lines,
    site_folder,
    repartition_files,
    with_gzip_status,
)
from heliovane.sources.object_store import ObjectStore, run_with_store
from heliovane.sources.parquet import replace_table
from heliovane.sources.scratch import is_managed_scratch, materialize
from heliovane.sources.unpacking import OK

DELETED = "deleted"


def _hash_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_blank(F.col("line_text"))).withColumn(
        "digest", F.unhex(F.sha2("line_text", 256))
    )


def compute_cleanup_outcomes(
    sites: DataFrame, lake: Lake, cutoff: datetime, inventory: DataFrame | None = None
) -> DataFrame:
    """Return ``n_lines``, ``n_missing`` (lines not in the site's history) and ``outcome`` per landing file.

    The outcome is the first match of ``unreadable``, ``unarchived``, ``recent`` (modified at or after
    ``cutoff``) and ``deleted`` (safe to delete). Lines are matched by the SHA-256 of their bytes against all
    of the site's history files; a matching file name is not sufficient. A naive ``cutoff`` is treated as UTC.
    """
    site = site_folder(F.col("object_key"), lake.landing_prefix).alias(SITE)
    files = materialize(
        with_gzip_status(
            repartition_files(list_landing_files(sites, lake, inventory)), lake.root
        ),
        "landing",
    )
    is_readable = F.col("status") == OK

    landing_lines = _hash_lines(
        read_lines(repartition_files(files.filter(is_readable)), lake.root)
    )
    archived_digests = (
        _hash_lines(read_history(sites.sparkSession, lake.history))
        .select("digest", SITE)
        .distinct()
    )
    line_counts = (
        landing_lines.select("object_key", "digest", site)
        .join(
            materialize(
                archived_digests.withColumn("is_archived", F.lit(True)), "archived"
            ),
            ["digest", SITE],
            "left",
        )
        .groupBy("object_key")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.isnull("is_archived")).alias("n_missing"),
        )
    )
    outcome = (
        F.when(~is_readable, "unreadable")
        .when(F.col("n_missing") > 0, "unarchived")
        .when(
            F.col("last_modified")
            >= cutoff.replace(tzinfo=cutoff.tzinfo or timezone.utc),
            "recent",
        )
        .otherwise(DELETED)
    )
    count_cols = (
        F.when(is_readable, F.coalesce(name, F.lit(0))).alias(name)
        for name in ("n_lines", "n_missing")
    )
    return files.join(line_counts, "object_key", "left").select(
        "object_key", site, outcome.alias("outcome"), *count_cols
    )


def clean_scratch_landing(
    sites: DataFrame,
    lake: Lake,
    cutoff: datetime,
    report_path: str,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Write the result of :func:`compute_cleanup_outcomes` to ``report_path``, then delete the eligible files.

    The library only deletes data it created in the same run, so ``lake`` must be a scratch lake. For a
    production lake, save the outcomes and pass the ``deleted`` keys to the object store's batch delete API.
    """
    if not is_managed_scratch(lake.root):
        raise PermissionError(f"{lake.root} is not a scratch lake of this run")

    def delete_objects(store: ObjectStore, keys: Iterator[tuple]) -> None:
        for (key,) in keys:
            store.delete(key)

    outcomes = replace_table(
        compute_cleanup_outcomes(sites, lake, cutoff, inventory), report_path
    )
    run_with_store(
        outcomes.filter(F.col("outcome") == DELETED).select("object_key"),
        lake.root,
        delete_objects,
    )
    return outcomes
