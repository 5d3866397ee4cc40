"""Shared Spark helpers for the corpus operators: document keys, text batching and staging tables."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliovane.llm.ragged import iter_chunk_slices
from heliovane.session import preferring
from heliovane.sources.scratch import materialize

CHUNK_BYTES = 2 << 20
"""Bytes of text a task processes at a time. Together with the longest single text, this bounds task memory."""

DOC_KEY_TYPE = "struct<no_id:boolean,id:long,variant:int>"

# A step's shuffle files can be cleaned up once its result has been written to shared storage.
_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def materialise_to_staging(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` to a staging table in shared storage, so the result survives executor loss."""
    with preferring(rows.sparkSession, _STAGING_CONF):
        return materialize(rows, purpose)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def doc_id() -> Column:
    """Return the document id cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def whole_text(column: str = "text") -> Column:
    """Return the document text as a string, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes, treating null as empty."""
    return whole_text().cast("binary").alias("text")


def doc_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same id. It sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.coalesce(doc_id(), F.lit(0)).alias("id"),
        F.hash(whole_text()).alias("variant"),
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the original ``doc_id`` from a :func:`doc_key`."""
    return F.when(~key["no_id"], key["id"])


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def to_bytes_list(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert an Arrow column of :func:`text_bytes` values to a Python list."""
    return column.to_numpy(zero_copy_only=False).tolist()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``chunk_bytes`` bytes, measured on the given binary column."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(
            pc.binary_length(batch[column]).to_numpy(), chunk_bytes
        ):
            yield batch[chunk_slice]


def apply_text_udf(func: Callable[[list[bytes]], Sequence], schema: str) -> Column:
    """Compute a struct column from each document's text. ``func`` maps a chunk of texts to one array per field.

    The UDF is marked non-deterministic only to stop Spark from re-evaluating it when the result is filtered.
    """
    output_schema = arrow_schema(schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = split_batches([pa.record_batch({"text": texts})], "text")
        results = [
            pa.record_batch(
                list(func(to_bytes_list(chunk["text"]))), schema=output_schema
            )
            for chunk in chunks
        ]
        return pa.concat_batches(results).to_struct_array()

    return F.arrow_udf(process_batch, StructType.fromDDL(schema)).asNondeterministic()(
        text_bytes()
    )


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting existing columns with the same names."""
    temp_column = unique_column_name(docs, "fields")
    docs_with_struct = docs.withColumn(temp_column, struct)
    field_names = docs_with_struct.schema[temp_column].dataType.names
    return docs_with_struct.withColumns(
        {name: F.col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of about ``chunk_bytes`` bytes of ``text``. It returns columns with any number of rows."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", chunk_bytes):
            yield pa.record_batch(list(func(chunk)), schema=output_schema)

    return rows.mapInArrow(process_partition, schema)
