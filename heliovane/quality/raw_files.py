"""Raw layer audits: corrupt landing files, duplicate or truncated history files, and schema drift."""

import io
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliovane.functions.json_fields import is_blank, json_shape
from heliovane.operators.joins import attach
from heliovane.operators.normalize import with_document
from heliovane.operators.ranks import with_running_count
from heliovane.schemas import SITE
from heliovane.sources.listing import landing_name
from heliovane.sources.object_store import to_record_batches, iter_batch_rows
from heliovane.sources.scratch import materialize
from heliovane.sources.unpacking import OK, gzip_status, iter_line_blocks

LINES_PER_BLOCK = 4_096

# Maps parsed Python types to JSON type names.
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    int: "integer",
    float: "decimal",
}


def _decompress_files(files: Iterator[tuple]) -> Iterator[tuple]:
    """Yield a metadata-only row for each file, followed by one row per block of lines if it is valid gzip."""
    for key, modified_epoch, content in files:
        metadata = key, modified_epoch, len(content), gzip_status(io.BytesIO(content))
        yield *metadata, []
        if metadata[-1] == OK:
            yield from (
                (*metadata, lines)
                for lines in iter_line_blocks(io.BytesIO(content), key)
            )


def landing_file_audit(objects: DataFrame) -> DataFrame:
    """Report each landing file's gzip status and count the lines that are not JSON objects.

    Files are decompressed inside tasks because Spark's built-in reader fails the job on a corrupt file.
    Lines are validated with the parser used by the refine step, so both apply the same rules.
    """
    schema = StructType.fromDDL(
        "object_key string, modified_epoch long, size_bytes long, status string, lines array<binary>"
    )
    arrow_schema = to_arrow_schema(schema)
    metadata_columns = schema.names[:-1]
    files = objects.where(~F.col("object_key").endswith("/"))
    files = files.select(
        "object_key", F.unix_seconds("last_modified").alias("modified_epoch"), "content"
    )
    blocks = files.mapInArrow(
        lambda batches: to_record_batches(
            _decompress_files(iter_batch_rows(batches)), arrow_schema, 128
        ),
        schema,
    )

    lines = blocks.select(
        *metadata_columns,
        F.explode_outer(F.col("lines").cast("array<string>")).alias("line"),
    )
    is_non_blank = ~is_blank(F.col("line"))
    count_conditions = {
        "n_lines": is_non_blank,
        "n_invalid": is_non_blank & F.col("document").isNull(),
    }
    counts = (
        F.when(F.col("status") == OK, F.count_if(condition)).alias(name)
        for name, condition in count_conditions.items()
    )
    return with_document(lines, "line").groupBy(*metadata_columns).agg(*counts)


def _ordered_digest(order_column: str) -> Column:
    """Aggregate a group's digests into one SHA-256 hash, sorted by ``order_column``. Group size must be bounded."""
    sorted_digests = F.sort_array(F.collect_list(F.struct(order_column, "digest")))
    return F.sha2(F.array_join(sorted_digests["digest"], ""), 256).alias("digest")


def history_repeat_copies(
    lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Return history files that duplicate an earlier file from the same site, with the original's file name.

    Only digests are shuffled, and they are combined block by block to avoid collecting a whole file in memory.
    """
    file_key = [SITE, "file_name"]
    line_digests = lines.select(
        *file_key,
        "line_no",
        F.sha2("line_text", 256).alias("digest"),
        F.lit(1).alias("n_equal"),
    )
    file_digests = (
        with_running_count(line_digests, file_key, "line_no", lines_per_block)
        .groupBy(*file_key, F.floor(F.col("n_below") / lines_per_block).alias("block"))
        .agg(_ordered_digest("line_no"), F.count("*").alias("n_lines"))
        .groupBy(*file_key)
        .agg(_ordered_digest("block"), F.sum("n_lines").alias("n_lines"))
    )
    file_digests = materialize(file_digests, "file-digests")
    content_key = ["digest", "n_lines", SITE]
    originals = file_digests.groupBy(*content_key).agg(
        F.min("file_name").alias("first_file_name")
    )
    duplicates = attach(file_digests, originals, content_key).where(
        F.col("file_name") != F.col("first_file_name")
    )
    return duplicates.select(*file_key, "first_file_name", "n_lines")


def history_truncated_copies(lines: DataFrame) -> DataFrame:
    """Find truncated history files, whose content is a prefix of a larger copy of the same landing file.

    Each copy is compared line by line with the largest copy only. Its last line may be incomplete.
    """
    file_key = [SITE, "file_name"]
    line_text = F.col("line_text")
    file_stats = lines.groupBy(*file_key).agg(
        F.sum(F.octet_length(line_text) + 1).alias("n_bytes"),
        F.count("*").alias("n_lines"),
        F.max("line_no").alias("last"),
    )
    file_stats = materialize(
        file_stats.withColumn("landing_name", landing_name(F.col("file_name"))),
        "file-sizes",
    )
    largest_copies = file_stats.groupBy(SITE, "landing_name").agg(
        F.max(F.struct("n_bytes", "file_name", "n_lines")).alias("full")
    )
    smaller_copies = attach(file_stats, largest_copies, [SITE, "landing_name"]).where(
        F.col("n_bytes") < F.col("full.n_bytes")
    )
    candidates = smaller_copies.select(
        *file_key,
        F.col("full.file_name").alias("full_file_name"),
        "n_lines",
        (F.col("full.n_lines") - F.col("n_lines")).alias("n_missing_lines"),
        "last",
    )
    candidates = materialize(candidates, "shorter-copies")

    full_lines = lines.select(
        SITE,
        F.col("file_name").alias("full_file_name"),
        "line_no",
        line_text.alias("full_text"),
    )
    full_lines = full_lines.join(candidates, [SITE, "full_file_name"], "left_semi")
    full_text = F.col("full_text")
    is_match = F.when(
        F.col("line_no") == F.col("last"), full_text.startswith(line_text)
    ).otherwise(full_text == line_text)
    return (
        lines.join(candidates, file_key)
        .join(full_lines, ["line_no", SITE, "full_file_name"])
        .groupBy(*file_key, "full_file_name", "n_lines", "n_missing_lines")
        .agg(F.count_if(is_match).alias("n_agreeing"))
        .where(F.col("n_agreeing") == F.col("n_lines"))
        .drop("n_agreeing")
    )


def _extract_typed_paths(shape: str | None) -> list[tuple[str, str]]:
    """Return the distinct (dotted path, JSON type) pairs for fields at any depth. Arrays are not traversed."""
    typed_paths = set()
    stack = [("", json.loads(shape or "{}"))]
    while stack:
        prefix, members = stack.pop()
        for name, value in members.items():
            typed_paths.add(
                (
                    (prefix + name).encode(errors="replace").decode(),
                    _JSON_TYPES[type(value)],
                )
            )
            if type(value) is dict:
                stack.append((f"{prefix}{name}.", value))
    return sorted(typed_paths)


def _extract_shape_fields(shapes: pa.Array) -> pa.Array:
    encoded = shapes.dictionary_encode(null_encoding="encode")
    return_type = pa.list_(
        pa.struct({"field_path": pa.string(), "json_type": pa.string()})
    )
    return pa.array(
        map(_extract_typed_paths, encoded.dictionary.to_pylist()), return_type
    ).take(encoded.indices)


def history_schema_census(lines: DataFrame) -> DataFrame:
    """Count the lines containing each field path and JSON type in each site's history.

    Lines are reduced to their JSON shapes and counted in the JVM. Only the distinct shapes, whose
    nesting depth is not known in advance, are traversed in Python.
    """
    shape = F.when(F.col("document").isNotNull(), json_shape(F.col("line_text"))).alias(
        "shape"
    )
    shapes = (
        with_document(lines, "line_text")
        .groupBy(SITE, shape)
        .agg(F.count("*").alias("n_lines"))
    )
    fields = F.arrow_udf(
        _extract_shape_fields, "array<struct<field_path:string,json_type:string>>"
    )("shape")
    field_counts = shapes.withColumn("fields", fields).select(
        SITE, "n_lines", F.inline_outer("fields")
    )
    return (
        field_counts.groupBy(SITE, "field_path", "json_type")
        .agg(F.sum("n_lines").alias("n_lines"))
        .dropna()
    )
