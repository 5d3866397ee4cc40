"""Command-line interface. Each job is a subcommand that takes paths as arguments and exits non-zero on failure."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from heliovane.catalog import discover_queries
from heliovane.operators.normalize import (
    CURRENT_LAYOUT,
    ENVELOPE_LAYOUT,
    MESSAGE_LAYOUTS,
)
from heliovane.plans import archive, gold, lake_runs, refine, unified
from heliovane.plans.business_report import write_business_report
from heliovane.plans.cleanup import compute_cleanup_outcomes
from heliovane.schemas import OBSERVATION, PROCESSED, SITE
from heliovane.session import build_session
from heliovane.sources.history import read_history
from heliovane.sources.lake import Lake
from heliovane.sources.parquet import read_required, read_table, replace_table
from heliovane.sources.scratch import release_scratch
from heliovane.sources.tables import load
from heliovane.streaming import aggregates, hops, live_gold, sessions, topic, upserts
from heliovane.streaming.compaction import compact_table
from heliovane.streaming.monitor import compute_lake_health
from heliovane.streaming.progress import monitor_query
from heliovane.streaming.runner import Run, await_all

log = logging.getLogger(__name__)

# Maps each live table to its start function and the extra CLI option it requires, if any.
_LIVE_TABLES = {
    "gold": (live_gold.start_live_gold, "history"),
    "low-wind-alerts": (live_gold.start_low_wind_alerts, "history"),
    "refined": (upserts.start_refined_upsert, "history"),
    "distinct": (upserts.start_dedupe, None),
    "latest": (upserts.start_latest_reading, None),
    "daily": (aggregates.start_daily_potential, "history"),
    "hourly": (aggregates.start_hourly_potential, "late_rows"),
    "sliding-wind": (aggregates.start_sliding_wind, None),
    "sessions": (sessions.start_reporting_sessions, None),
}


def _build_lake(args: Namespace) -> Lake:
    return Lake(args.lake, args.landing_prefix, args.history_prefix)


def _load_sites(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        spark.createDataFrame(args.site, "string").toDF(SITE)
        if args.site
        else load(spark, _build_lake(args), "sites")
    )


def _load_inventory(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return spark.read.parquet(args.inventory) if args.inventory else None


def _run_archive(spark: SparkSession, args: Namespace) -> None:
    """Copy each site's latest landing file, or all unarchived files, to history."""
    job = archive.archive_missing if args.all_missing else archive.archive_latest
    job(
        _load_sites(spark, args),
        _build_lake(args),
        args.run_time or datetime.now(timezone.utc),
        _load_inventory(spark, args),
    )


def _run_landing_to_gold(spark: SparkSession, args: Namespace) -> None:
    """Archive each site's latest landing file, then rebuild refined and gold."""
    run_time = args.run_time or datetime.now(timezone.utc)
    lake_runs.run_landing_to_gold(
        _load_sites(spark, args),
        _build_lake(args),
        run_time,
        _load_inventory(spark, args),
    )


def _run_cleanup_list(spark: SparkSession, args: Namespace) -> None:
    """List old landing files that can be deleted without data loss, and the reasons for retaining the rest."""
    outcomes_df = compute_cleanup_outcomes(
        _load_sites(spark, args),
        _build_lake(args),
        args.cut_off,
        _load_inventory(spark, args),
    )
    replace_table(outcomes_df, args.output).groupBy("outcome").count().show()


def _build_refine_options(args: Namespace) -> refine.RefineOptions:
    layouts = (
        [ENVELOPE_LAYOUT, CURRENT_LAYOUT] if args.current_layout else [ENVELOPE_LAYOUT]
    )
    return refine.RefineOptions(layouts, args.strict, args.skip_damaged)


def _run_refine(spark: SparkSession, args: Namespace) -> None:
    """Build the typed refined table from raw history."""
    if args.quarantine:
        lines_df = read_history(spark, args.history, args.skip_damaged)
        refine.refine_validated(
            lines_df, args.refined, args.quarantine, _build_refine_options(args)
        )
    elif args.checkpoint:
        refine.refine_new_files(
            spark,
            args.history,
            args.refined,
            args.checkpoint,
            _build_refine_options(args),
        )
    else:
        refine.rebuild_refined(
            spark, args.history, args.refined, _build_refine_options(args)
        )


def _run_gold(spark: SparkSession, args: Namespace) -> None:
    """Score the refined table and overwrite the gold table and its CSV export."""
    gold.publish_gold(spark, args.refined, args.gold, args.csv, args.single_csv)


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Rebuild refined from history, then gold from refined."""
    lake_runs.run_daily_batch(
        spark, _build_lake(args), args.single_csv, _build_refine_options(args)
    )


def _run_unified(spark: SparkSession, args: Namespace) -> None:
    """Score batch and streamed readings together and overwrite the unified gold table."""
    if args.dedupe:
        unified.publish_unified_deduped(
            spark, args.refined, args.processed_stream, args.unified
        )
    else:
        unified.publish_unified(
            spark, args.refined, args.processed_stream, args.unified, args.full_calendar
        )


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill gold with streamed readings that the batch pipeline missed."""
    gold.backfill_gold(read_table(spark, args.raw_stream, OBSERVATION), args.gold).show(
        truncate=False
    )


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Generate the business report from a directory tree of gold CSV exports."""
    write_business_report(spark, args.csv, args.output)


def _read_message_stream(
    spark: SparkSession, args: Namespace, mirror_path: str | None
) -> DataFrame:
    if args.broker:
        return topic.subscribe(spark, args.broker, args.topic, args.batch_size)
    if mirror_path is None:
        raise ValueError("name the messages with --broker or --mirror")
    return topic.read_mirror_stream(spark, mirror_path, args.batch_size)


def _run_full_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Refresh every layer, from history and messages to unified gold."""
    lake = _build_lake(args)
    lake_runs.run_whole_lake(
        _read_message_stream(spark, args, lake.topic_mirror),
        lake,
        args.layout,
        _build_refine_options(args),
    )


def _run_stream_mirror(spark: SparkSession, args: Namespace) -> None:
    """Mirror raw Kafka messages to a table without decoding them."""
    messages_df = topic.subscribe(spark, args.broker, args.topic, args.batch_size)
    await_all(
        topic.start_mirror(messages_df, args.mirror, Run(args.checkpoint, args.every))
    )


def _run_stream_raw(spark: SparkSession, args: Namespace) -> None:
    """Ingest messages into the raw-stream table as typed rows."""
    messages_df = _read_message_stream(spark, args, args.mirror)
    run_config = Run(args.checkpoint, args.every)
    if args.dead_letters:
        query = hops.start_validated_ingest(
            messages_df, args.raw_stream, args.dead_letters, run_config
        )
    else:
        query = hops.start_raw_stage(
            messages_df, args.raw_stream, run_config, args.layout
        )
    monitor_query(spark, query, args.raw_stream)


def _run_stream_processed(spark: SparkSession, args: Namespace) -> None:
    """Stream the raw-stream table, add calendar columns and append the rows partitioned by site."""
    run_config = Run(args.checkpoint, args.every)
    query = hops.start_processed_stage(
        spark, args.raw_stream, args.processed_stream, run_config, args.batch_size
    )
    monitor_query(spark, query, args.processed_stream)


def _run_live(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a live table from the raw-stream table."""
    start_query, required_option = _LIVE_TABLES[args.kind]
    query_kwargs = {}
    if required_option is not None:
        if (path := getattr(args, required_option)) is None:
            raise ValueError(
                f"the {args.kind} table needs --{required_option.replace('_', '-')}"
            )
        query_kwargs[required_option] = (
            read_required(spark, path, OBSERVATION)
            if required_option == "history"
            else path
        )
    stream_df = hops.read_readings_stream(spark, args.raw_stream, args.batch_size)
    await_all(
        start_query(
            stream_df,
            args.table,
            Run(args.checkpoint, args.every, args.fold_every),
            **query_kwargs,
        )
    )


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Write and verify a compacted copy of the processed-stream table."""
    compact_table(spark, args.processed_stream, args.copy, PROCESSED).show(
        truncate=False
    )


def _run_monitor(spark: SparkSession, args: Namespace) -> None:
    """Show each streaming stage's throughput, backlog and latency; fail if any stage is stalled."""
    health_df = compute_lake_health(
        spark, _build_lake(args), datetime.now(timezone.utc), args.stall_after
    )
    health_df.show(truncate=False)
    if stalled_stages := [row.hop for row in health_df.filter("is_stalled").collect()]:
        raise RuntimeError(f"stalled: {', '.join(sorted(stalled_stages))}")


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a lake or a snapshot."""
    query_kwargs = {
        name: value
        for name in ("site", "test_from")
        if (value := getattr(args, name)) is not None
    }
    result_df = discover_queries()[args.name](
        spark, _build_lake(args) if args.lake else args.snapshot, **query_kwargs
    )
    if args.output:
        replace_table(result_df, args.output)
    else:
        result_df.show(truncate=False)


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed ``job`` attribute holds the selected subcommand's handler."""
    parser = ArgumentParser(
        prog="heliovane",
        description="A weather data lake and renewable-energy analytics.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        job: Callable,
        *required_flags: str,
        parents: Sequence[ArgumentParser] = (),
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=list(parents)
        )
        subparser.set_defaults(job=job)
        for flag in required_flags:
            subparser.add_argument(flag, required=True)
        return subparser

    batch_parser = ArgumentParser(add_help=False)
    batch_parser.add_argument(
        "--batch-size",
        type=int,
        help="most messages of a broker, or files of a folder, per batch",
    )
    stream_parser = ArgumentParser(add_help=False, parents=[batch_parser])
    stream_parser.add_argument(
        "--checkpoint", required=True, help="folder for this job's progress"
    )
    stream_parser.add_argument(
        "--every", help="keep running with this interval, such as '30 seconds'"
    )
    message_parser = ArgumentParser(add_help=False)
    message_parser.add_argument(
        "--broker",
        help="Kafka bootstrap servers; without them, the topic's mirror is read",
    )
    message_parser.add_argument("--topic", default=topic.DEFAULT_TOPIC)
    message_parser.add_argument(
        "--layout",
        choices=MESSAGE_LAYOUTS,
        default="flat",
        help="where messages keep their fields",
    )
    refine_parser = ArgumentParser(add_help=False)
    refine_parser.add_argument(
        "--current-layout", action="store_true", help="also read the 'current' layout"
    )
    refine_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a value that is not a fitting number",
    )
    refine_parser.add_argument(
        "--skip-damaged",
        action="store_true",
        help="go on past history files that don't unpack",
    )

    prefix_parser = ArgumentParser(add_help=False)
    prefix_parser.add_argument(
        "--landing-prefix",
        default=Lake.landing_prefix,
        help="the landing folder within the lake",
    )
    prefix_parser.add_argument(
        "--history-prefix",
        default=Lake.history_prefix,
        help="the history folder within the lake",
    )
    landing_parser = ArgumentParser(add_help=False, parents=[prefix_parser])
    landing_parser.add_argument(
        "--site",
        action="append",
        help="repeatable; by default the lake's table of sites",
    )
    landing_parser.add_argument(
        "--inventory", help="Parquet bucket inventory to use instead of listing"
    )
    archive_parser = ArgumentParser(add_help=False, parents=[landing_parser])
    archive_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time for the names; by default now",
    )

    subparser = add_command("archive", _run_archive, "--lake", parents=[archive_parser])
    subparser.add_argument(
        "--all-missing", action="store_true", help="copy every file that history lacks"
    )
    add_command(
        "landing-to-gold", _run_landing_to_gold, "--lake", parents=[archive_parser]
    )
    subparser = add_command(
        "cleanup-list",
        _run_cleanup_list,
        "--lake",
        "--output",
        parents=[landing_parser],
    )
    subparser.add_argument(
        "--cut-off",
        type=datetime.fromisoformat,
        required=True,
        help="later files stay; ISO time",
    )

    subparser = add_command(
        "refine", _run_refine, "--history", "--refined", parents=[refine_parser]
    )
    exclusive_group = subparser.add_mutually_exclusive_group()
    exclusive_group.add_argument(
        "--quarantine",
        help="move unusable lines here and keep one version of each reading",
    )
    exclusive_group.add_argument(
        "--checkpoint", help="append only unseen files, remembering them here"
    )

    subparser = add_command("gold", _run_gold, "--refined", "--gold")
    subparser.add_argument("--csv", help="folder for the CSV copy")
    for csv_subparser in (
        subparser,
        add_command(
            "daily", _run_daily, "--lake", parents=[prefix_parser, refine_parser]
        ),
    ):
        csv_subparser.add_argument(
            "--single-csv", action="store_true", help="write the CSV copy as one file"
        )

    subparser = add_command(
        "unified", _run_unified, "--refined", "--processed-stream", "--unified"
    )
    exclusive_group = subparser.add_mutually_exclusive_group()
    exclusive_group.add_argument(
        "--full-calendar",
        action="store_true",
        help="give batch rows all calendar columns",
    )
    exclusive_group.add_argument(
        "--dedupe",
        action="store_true",
        help="count each reading once; batch outranks stream",
    )

    add_command("backfill", _run_backfill, "--raw-stream", "--gold")
    add_command("report", _run_report, "--csv", "--output")
    add_command(
        "lake",
        _run_full_pipeline,
        "--lake",
        parents=[prefix_parser, refine_parser, message_parser, batch_parser],
    )
    add_command(
        "stream-mirror",
        _run_stream_mirror,
        "--broker",
        "--topic",
        "--mirror",
        parents=[stream_parser],
    )

    subparser = add_command(
        "stream-raw",
        _run_stream_raw,
        "--raw-stream",
        parents=[message_parser, stream_parser],
    )
    subparser.add_argument("--mirror", help="folder of mirrored messages")
    subparser.add_argument(
        "--dead-letters", help="accept both layouts and send unusable messages here"
    )

    add_command(
        "stream-processed",
        _run_stream_processed,
        "--raw-stream",
        "--processed-stream",
        parents=[stream_parser],
    )

    subparser = add_command(
        "live", _run_live, "--raw-stream", "--table", parents=[stream_parser]
    )
    subparser.add_argument("kind", choices=_LIVE_TABLES)
    subparser.add_argument("--history", help="the refined table to start from")
    subparser.add_argument(
        "--late-rows", help="folder for readings that miss their hour"
    )
    subparser.add_argument(
        "--fold-every",
        type=int,
        default=Run.fold_every,
        metavar="BATCHES",
        help="deltas per fold",
    )

    add_command("compact", _run_compact, "--processed-stream", "--copy")
    subparser = add_command("monitor", _run_monitor, "--lake", parents=[prefix_parser])
    subparser.add_argument(
        "--stall-after", type=float, default=600.0, metavar="SECONDS"
    )

    subparser = add_command("query", _run_query, parents=[prefix_parser])
    subparser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="see the 'list' command",
    )
    subparser.add_argument(
        "--output",
        help="write the result here as Parquet instead of showing its first rows",
    )
    subparser.add_argument("--site", help="for filter_site: the site to extract")
    subparser.add_argument(
        "--test-from",
        type=date.fromisoformat,
        help="for learned models: the first held-out date",
    )
    exclusive_group = subparser.add_mutually_exclusive_group(required=True)
    exclusive_group.add_argument("--lake")
    exclusive_group.add_argument("--snapshot")

    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:<30}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("heliovane").setLevel(logging.INFO)
    try:
        args.job(build_session(f"heliovane {args.command}"), args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    finally:
        release_scratch()
    return 0
