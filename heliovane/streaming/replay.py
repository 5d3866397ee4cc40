"""Replay a recorded stream to test a streaming job or rebuild its table from scratch."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.sources.parquet import append_rows
from heliovane.streaming.runner import read_table_stream


def split_by_arrival(
    df: DataFrame, arrival_col: Column, n_chunks: int
) -> list[DataFrame]:
    """Split all rows into ``n_chunks`` equal-width ranges of the numeric ``arrival_col``. Nulls go in the first."""
    min_arrival, max_arrival = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    boundaries = (
        []
        if min_arrival is None
        else [
            min_arrival + (max_arrival - min_arrival) * i // n_chunks
            for i in range(1, n_chunks)
        ]
    )
    chunk_index = sum(
        (F.when(arrival_col > boundary, 1).otherwise(0) for boundary in boundaries),
        F.lit(0),
    )
    return [df.filter(chunk_index == i) for i in range(n_chunks)]


def replay(
    df: DataFrame, arrival_col: Column, landing_path: str, n_chunks: int
) -> Iterator[DataFrame]:
    """Append each :func:`split_by_arrival` chunk to ``landing_path``, yielding a stream over that path after each.

    Running a job on each yielded stream exercises a stop and restart between chunks.
    """
    for chunk_df in split_by_arrival(df, arrival_col, n_chunks):
        append_rows(chunk_df, landing_path)
        yield read_table_stream(df.sparkSession, landing_path, df.schema)


def replay_messages(
    messages: DataFrame, landing_path: str, n_chunks: int = 2
) -> Iterator[DataFrame]:
    """:func:`replay` topic messages in offset order."""
    return replay(messages, F.col("msg_offset"), landing_path, n_chunks)


def replay_readings(
    readings: DataFrame, landing_path: str, n_chunks: int = 2
) -> Iterator[DataFrame]:
    """:func:`replay` streamed readings in ``landed_at`` order."""
    return replay(readings, F.unix_micros("landed_at"), landing_path, n_chunks)
