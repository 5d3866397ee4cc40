"""Helpers for building small test inputs and comparing results."""

import gzip
import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from heliovane.schemas import LANDED, MESSAGE, OBSERVATION
from heliovane.sources.lake import Lake
from heliovane.sources.tables import TABLES, table_path
from heliovane.specs import spec_sql

HOUR, DAY = 3_600, 86_400
MIDNIGHT = 1_704_067_200
NOON = MIDNIGHT + 12 * HOUR

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def to_utc_datetime(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, timezone.utc)


def make_reading(site: str | None = "north", dt: int | None = NOON, **changes) -> dict:
    """Build a complete reading from valid defaults, overriding the fields in ``changes``."""
    defaults = {
        "dt": dt,
        "lat": 10.0,
        "lon": 20.0,
        "temp": 20.0,
        "humidity": 60,
        "wind_speed": 5.0,
        "clouds": 10,
    }
    return defaults | {"source_stream": site} | changes


def make_landed_reading(
    site: str | None = "north",
    dt: int | None = NOON,
    at: float | None = None,
    **changes,
) -> dict:
    """Build a streamed reading ingested at ``at`` (epoch seconds), by default one minute after its event time."""
    return make_reading(site, dt, **changes) | {
        "landed_at": to_utc_datetime(dt + 60 if at is None else at)
    }


def make_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    rows = list(rows)
    schema = LANDED if rows and "landed_at" in rows[0] else OBSERVATION
    return spark.createDataFrame(pa.Table.from_pylist(rows, to_arrow_schema(schema)))


def envelope(row: dict, **extra_fields) -> dict:
    """Wrap a reading in the Airbyte connector's nested record format."""
    fields = {
        "dt": row["dt"],
        "coord": {"lat": row["lat"], "lon": row["lon"]},
        "main": {"temp": row["temp"], "humidity": row["humidity"]},
        "wind": {"speed": row["wind_speed"]},
        "clouds": {"all": row["clouds"]},
    }
    return {"_airbyte_data": fields | extra_fields}


def write_landing_object(
    lake: Lake, key: str, content: bytes, modified: float | None = None
) -> Path:
    file = Path(lake.path(key))
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)
    if modified is not None:
        os.utime(file, (modified, modified))
    return file


def write_history_file(lake: Lake, site: str, name: str, rows: Iterable[dict]) -> Path:
    lines = "".join(json.dumps(envelope(row)) + "\n" for row in rows)
    return write_landing_object(
        lake,
        f"{lake.history_prefix}/{site}/{name}.jsonl.gz",
        gzip.compress(lines.encode()),
    )


def write_mirror_messages(
    spark: SparkSession,
    mirror_path: str,
    messages: Iterable,
    modified: float | None = None,
) -> None:
    """Append one Parquet file of JSON messages to a topic mirror, setting its mtime to ``modified`` if given."""
    existing_files = set(Path(mirror_path).glob("*.parquet"))
    rows = [
        (offset, to_utc_datetime(NOON), json.dumps(message).encode())
        for offset, message in enumerate(messages)
    ]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(
        mirror_path
    )
    if modified is not None:
        (file,) = set(Path(mirror_path).glob("*.parquet")) - existing_files
        os.utime(file, (modified, modified))


def read_file_contents(directory: str | Path) -> dict[str, bytes]:
    return {
        str(file.relative_to(directory)): file.read_bytes()
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


def connect_duckdb(snapshot: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the snapshot."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(table_path(snapshot, name)).create_view(name)
    return connection


def fetch_grouped_values(
    snapshot: str, group_keys: str, value_expr: str, condition: str
) -> dict[tuple, np.ndarray]:
    """Compute the snapshot's scored gold rows in DuckDB, filter them and collect ``value_expr`` per group."""
    sql = f"SELECT {group_keys}, list({value_expr}) FROM ({spec_sql('job_gold')}) WHERE {condition} GROUP BY ALL"
    return {
        row[:-1]: np.array(row[-1])
        for row in connect_duckdb(snapshot).sql(sql).fetchall()
    }


def _sort_rows(rows: list[tuple], float_indices: set[int]) -> list[tuple]:
    """Sort rows by non-float columns first, so floating-point error cannot change which rows are compared."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, value)
            for index, value in enumerate(row)
            if index not in float_indices
        ]
        rounded_values = [
            math.inf if row[index] is None else float(f"{row[index]:.9g}")
            for index in sorted(float_indices)
        ]
        return exact_values, rounded_values

    return sorted(rows, key=sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same rows in any order, including duplicates, with floats within ``tolerance``."""
    row_lists = [
        list(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
        for rows in (actual, expected)
    ]
    float_indices = {
        index
        for rows in row_lists
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }
    for actual_row, expected_row in zip(
        *(_sort_rows(rows, float_indices) for rows in row_lists)
    ):
        if actual_row != expected_row:
            for a, b in zip(actual_row, expected_row, strict=True):
                both_floats = isinstance(a, float) and isinstance(b, float)
                values_match = (
                    math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                    if both_floats
                    else a == b
                )
                assert values_match, f"{actual_row} != {expected_row}"
    assert len(row_lists[0]) == len(
        row_lists[1]
    ), f"{len(row_lists[0])} rows instead of {len(row_lists[1])}"


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort an Arrow table like :func:`_sort_rows`, for results too large to sort row by row."""
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_columns = [
        np.round(column.to_numpy(), 8)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(position): column
            for position, column in enumerate(exact_columns + rounded_columns)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_matches_sql(actual: DataFrame, snapshot: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the result of a DuckDB query."""
    expected = connect_duckdb(snapshot).sql(sql)
    expected_types = [
        _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{actual.dtypes} != {expected.columns}, {expected_types}"
    actual_table = actual.toArrow()
    expected_table = pa.table(expected)
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for name, actual_col, expected_col in zip(
        actual_table.column_names,
        _sort_table(actual_table).columns,
        _sort_table(expected_table).columns,
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=5e-10,
                atol=5e-10,
                err_msg=name,
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name} differs:{actual_col.combine_chunks().diff(expected_col.combine_chunks())[:500]}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
