"""Merge micro-batches into a merge-on-read Parquet table exactly once, at a cost proportional to batch size.

Each batch writes only its own changes, as a delta in the table's ``_deltas`` directory, and
:func:`read_merged` merges the deltas with the affected partitions. Every few batches, or
immediately if the table is empty, the deltas are compacted (folded) into those partitions and their
slots are reused. A plain Parquet reader sees the table as of the last compaction.

Compaction first stages the new partition contents and then copies them into the table. If the job fails
while copying, readers and the restarted job use the staged rows instead of the partially updated partitions, so no
row is lost and no batch is applied twice. A table must have a single writer, and readers should retry
if a partition is replaced mid-read. Staged rows are deleted once copied, except those left by a crashed run.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from heliovane.operators.gold import union_tables
from heliovane.sources import folders
from heliovane.sources.parquet import (
    get_partition_values,
    read_optional,
    read_partitions,
    read_table,
    replace_partitions,
    replace_table,
    write_table,
)
from heliovane.sources.scratch import ManagedFolder
from heliovane.streaming.runner import Run, for_each_batch

# Marker files in a delta directory: delta committed; compaction staged up to this delta; delta compacted.
_COMPLETE = "_batch"
_STAGED = "_staged"
_FOLDED = "_folded"


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging changes into a table. Changes must have the table's columns."""

    schema: StructType
    combine: Callable[[DataFrame], DataFrame]
    """Reduces the union of existing rows and changes to the merged result."""

    partition_by: str
    """The partition column. It must have bounded cardinality, such as a date."""

    absorbed: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    """Given the table and the changes, returns the rows that may change partition. Only needed if rows can move."""

    derived: Callable[[], list[Column]] = list
    """Returns derived columns, which are stored only for downstream readers."""


class _LiveTable:
    """A merge-on-read table made up of base partitions and deltas."""

    def __init__(self, spark: SparkSession, path: str, rule: MergeRule):
        self._spark = spark
        self._path = path
        self._rule = rule

    def _place(self, slot: int) -> str:
        return f"{self._path}/_deltas/{slot}"

    def _has(self, delta: str, marker: str) -> bool:
        return folders.exists(self._spark, f"{delta}/{marker}")

    def _deltas(self) -> list[str]:
        """List the paths of committed deltas. Slots are reused from zero after each compaction."""
        delta_paths: list[str] = []
        while self._has(self._place(len(delta_paths)), _COMPLETE):
            delta_paths.append(self._place(len(delta_paths)))
        return delta_paths

    def _unfolded(self) -> list[str]:
        return [delta for delta in self._deltas() if not self._has(delta, _FOLDED)]

    def _is_folding(self, deltas: list[str]) -> bool:
        return bool(deltas) and self._has(deltas[-1], _STAGED)

    def _merged(self, deltas: list[str]) -> tuple[DataFrame, list[str]]:
        """Return the merged rows of the partitions affected by the deltas, and their partition values."""
        spark, rule = self._spark, self._rule
        if self._is_folding(deltas):
            manifest = folders.read_json_file(spark, f"{deltas[-1]}/{_STAGED}")
            return read_table(spark, manifest["rows"], rule.schema), manifest["touched"]
        changes_df = affected_df = union_tables(
            *(read_table(spark, delta, rule.schema) for delta in deltas)
        )
        if rule.absorbed is not None:
            affected_df = union_tables(
                changes_df,
                rule.absorbed(
                    read_optional(spark, self._path, rule.schema), changes_df
                ),
            )
        affected_partitions = get_partition_values(affected_df, rule.partition_by)
        base_df = read_partitions(
            spark, self._path, rule.schema, rule.partition_by, affected_partitions
        )
        return (
            rule.combine(union_tables(base_df, changes_df)).select(*rule.schema.names),
            affected_partitions,
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        base_df = read_optional(self._spark, self._path, self._rule.schema)
        if not (deltas := self._unfolded()):
            return base_df
        merged_df, affected_partitions = self._merged(deltas)
        return union_tables(
            base_df.filter(
                ~F.col(self._rule.partition_by).cast("string").isin(affected_partitions)
            ),
            merged_df,
        )

    def add(self, changes_df: DataFrame, batch_id: int, fold_every: int) -> None:
        """Idempotently write a batch's changes as a delta and compact if due, completing any interrupted attempt."""
        commit_marker = {"batch_id": batch_id}
        if not any(
            folders.read_json_file(self._spark, f"{delta}/{_COMPLETE}") == commit_marker
            for delta in self._deltas()
        ):
            delta_path = self._place(len(self._unfolded()))
            write_table(changes_df.select(*self._rule.schema.names), delta_path)
            folders.write_json_file(
                self._spark, f"{delta_path}/{_COMPLETE}", commit_marker
            )
        deltas = self._unfolded()
        should_compact = (
            len(deltas) >= fold_every
            or self._is_folding(deltas)
            or not folders.has_data(self._spark, self._path)
        )
        if deltas and should_compact:
            self._fold(deltas)

    def _fold(self, deltas: list[str]) -> None:
        staging_dir = None
        if not self._is_folding(deltas):
            merged_df, affected_partitions = self._merged(deltas)
            staging_dir = ManagedFolder(self._spark, f"{self._path}/_deltas")
            write_table(merged_df, staging_dir.path)
            folders.write_json_file(
                self._spark,
                f"{deltas[-1]}/{_STAGED}",
                {"rows": staging_dir.path, "touched": affected_partitions},
            )
        self._publish(*self._merged(deltas))
        for delta in deltas:
            folders.write_json_file(self._spark, f"{delta}/{_FOLDED}", {})
        if staging_dir is not None:
            staging_dir.remove()

    def _publish(self, staged_df: DataFrame, touched: list[str]) -> None:
        output_df = staged_df.select("*", *self._rule.derived())
        partition_by = self._rule.partition_by
        replace_partitions(output_df, self._path, partition_by)
        if self._rule.absorbed is not None:
            for empty_partition in set(touched) - set(
                get_partition_values(staged_df, partition_by)
            ):
                write_table(
                    output_df.limit(0).drop(partition_by),
                    f"{self._path}/{partition_by}={empty_partition}",
                )


def read_merged(spark: SparkSession, table: str, rule: MergeRule) -> DataFrame:
    """Read a live table's current rows. Only partitions with pending deltas are merged; the rest is a plain scan."""
    return _LiveTable(spark, table, rule).read()


def start_merging(
    stream: DataFrame,
    table: str,
    run: Run,
    rule: MergeRule,
    changes_of: Callable[[DataFrame], DataFrame],
    initial: Callable[[], DataFrame] | None = None,
    side_output: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Apply ``changes_of`` to each batch and merge the result into a table, seeded from ``initial`` on the first run.

    ``side_output`` is also called with each batch and its id. It must be idempotent, as batches can be replayed.
    """
    spark = stream.sparkSession
    if run.is_first(spark):
        if initial is not None:
            replace_table(
                initial().select(*rule.schema.names, *rule.derived()),
                table,
                rule.partition_by,
            )
        elif (
            folders.exists(spark, f"{table}/_deltas")
            or not read_optional(spark, table, rule.schema).isEmpty()
        ):
            raise FileExistsError(
                f"{table} has rows that a stream without its checkpoint would count again"
            )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if side_output is not None:
            side_output(batch_df, batch_id)
        _LiveTable(batch_df.sparkSession, table, rule).add(
            changes_of(batch_df), batch_id, run.fold_every
        )

    return for_each_batch(stream, merge_batch, run)
