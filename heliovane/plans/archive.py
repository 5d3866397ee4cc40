"""Archive landing files by copying them into each site's history under timestamped names.

Listing and copying run on the executors, and a Spark query selects the files to copy. Landing
files and existing history are never modified, and every run writes a manifest under ``logs/``.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.schemas import SITE
from heliovane.session import get_parallelism
from heliovane.sources.lake import Lake
from heliovane.sources.listing import (
    file_name,
    landing_name,
    list_site_files,
    site_files_in_inventory,
)
from heliovane.sources.object_store import ObjectStore, map_with_store
from heliovane.sources.parquet import replace_table
from heliovane.sources.scratch import materialize

STAMP_FORMAT = "%Y%m%dT%H%M%SZ"

_MANIFEST_SCHEMA = f"{SITE} string, object_key string, history_key string, size_bytes long, sha256 string"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ArchiveRun:
    """Result of an archive run: the manifest of copied files and the sites with no landing file."""

    copies: DataFrame
    sites_without_file: DataFrame


def format_run_timestamp(run_time: datetime) -> str:
    """Format a run time as ``yyyyMMddTHHmmssZ``. Naive datetimes are treated as UTC."""
    return (
        run_time.astimezone(timezone.utc) if run_time.tzinfo else run_time
    ).strftime(STAMP_FORMAT)


def history_key(
    site: Column,
    object_key: Column,
    run_time: datetime,
    prefix: str = Lake.history_prefix,
) -> Column:
    """Build a landing file's archive key from its site's history folder, the run timestamp and its file name."""
    return F.concat(
        F.lit(f"{prefix}/"),
        site,
        F.lit(f"/{format_run_timestamp(run_time)}_"),
        file_name(object_key),
    )


def archive_sort_key(history_name: Column) -> Column:
    """Extract the timestamp from a history file name as a sortable number, or null if it has none."""
    return F.replace(
        F.regexp_extract(history_name, r"^\d{8}T\d{6}", 0), F.lit("T")
    ).try_cast("long")


def get_latest_files(listing: DataFrame, *keys: str) -> DataFrame:
    """Return the most recently modified ``object_key`` per group, breaking ties by the smallest key."""
    latest = F.min(F.struct(-F.unix_micros("last_modified"), "object_key"))
    return listing.groupBy(*keys).agg(latest["object_key"].alias("object_key"))


def list_landing_files(
    sites: DataFrame, lake: Lake, inventory: DataFrame | None = None
) -> DataFrame:
    """List the sites' landing files from the bucket inventory if given, otherwise from the object store."""
    if inventory is None:
        return list_site_files(sites, lake.root, lake.landing_prefix)
    return site_files_in_inventory(inventory, sites, lake.landing_prefix)


def _copy_files(store: ObjectStore, orders: Iterator[tuple]) -> Iterator[tuple]:
    for site, source_key, target_key in orders:
        store.copy(source_key, target_key)
        yield site, source_key, target_key, *store.measure(target_key)


def _copy_to_history(
    files: DataFrame, lake: Lake, run_time: datetime, manifest_path: str
) -> DataFrame:
    """Copy ``files`` to history, reading each copy back to record its size and checksum in the manifest."""
    target_key = history_key(
        F.col(SITE), F.col("object_key"), run_time, lake.history_prefix
    )
    copy_requests = files.select(SITE, "object_key", target_key.alias("history_key"))
    repartitioned = copy_requests.repartition(
        get_parallelism(files.sparkSession), "object_key"
    )
    return replace_table(
        map_with_store(repartitioned, lake.root, _copy_files, _MANIFEST_SCHEMA),
        manifest_path,
    )


def archive_latest(
    sites: DataFrame, lake: Lake, run_time: datetime, inventory: DataFrame | None = None
) -> ArchiveRun:
    """Copy each site's latest landing file, regardless of its contents or whether it is already archived."""
    log_dir = lake.path(f"logs/archive_latest/{format_run_timestamp(run_time)}")
    latest_files = get_latest_files(list_landing_files(sites, lake, inventory), SITE)
    site_files = materialize(
        sites.select(SITE).distinct().join(latest_files, SITE, "left"), "newest-files"
    )

    has_file = F.col("object_key").isNotNull()
    sites_without_file = replace_table(
        site_files.filter(~has_file).select(SITE), f"{log_dir}/sites_without_file"
    )
    if n_sites := sites_without_file.count():
        log.warning(
            "%d site(s) have no landing file; they are listed in %s/sites_without_file",
            n_sites,
            log_dir,
        )
    return ArchiveRun(
        _copy_to_history(
            site_files.filter(has_file), lake, run_time, f"{log_dir}/copies"
        ),
        sites_without_file,
    )


def archive_missing(
    sites: DataFrame, lake: Lake, run_time: datetime, inventory: DataFrame | None = None
) -> DataFrame:
    """Copy each non-empty ``.jsonl.gz`` landing file whose name is not in its site's history; return the manifest.

    The file list is materialized before copying starts, so a retried task cannot mistake this run's
    copies for existing history.
    """
    name = file_name(F.col("object_key"))
    is_data_file = (F.col("size_bytes") > 0) & name.endswith(".jsonl.gz")
    candidates = (
        list_landing_files(sites, lake, inventory)
        .filter(is_data_file)
        .withColumn("name", name)
    )
    archived = list_site_files(sites, lake.root, lake.history_prefix).select(
        SITE, landing_name(name).alias("name")
    )
    missing = get_latest_files(candidates, SITE, "name").join(
        archived, [SITE, "name"], "left_anti"
    )
    manifest_path = lake.path(
        f"logs/archive_missing/{format_run_timestamp(run_time)}/copies"
    )
    return _copy_to_history(
        materialize(missing, "missing-files"), lake, run_time, manifest_path
    )
