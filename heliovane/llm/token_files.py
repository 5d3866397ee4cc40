"""Binary file format for a tokenized corpus. Tokens are stored by frequency rank, so most take a single byte.

A corpus directory contains:

- ``part-NNNNNN.tokens``: blocks of documents in ascending ``doc_id`` order. Each block has a header,
  one entry per document (id, validity flag and token count), then the Stream VByte control bytes
  and data bytes of the token ranks. All integers are little-endian.
- ``ranking.u32``: the mapping from rank to token id.
- ``manifest``: a Parquet table listing each file with its global token offset.
  It is written last, so its presence marks the directory as complete.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heliovane.llm.frames import (
    arrow_schema,
    doc_id,
    split_batches,
    materialise_to_staging,
    text_bytes,
    to_bytes_list,
)
from heliovane.llm.ragged import lengths_to_offsets, pack_sequences, unpack_sequences
from heliovane.llm.stream_vbyte import decode, encode
from heliovane.llm.tokenizing import TextEncoder, WordEncoder, is_word_level
from heliovane.session import get_parallelism
from heliovane.sources import folders
from heliovane.sources.object_store import ObjectStore

_RANKING, _MANIFEST = "ranking.u32", "manifest"
_FILES_SCHEMA = "part int, n_docs long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Number of text chunks encoded together, so words repeated across them are encoded only once.
_MAX_BUFFERED_CHUNKS = 24

_MAGIC = b"HVT1"
# Magic bytes, document count, token count, data size in bytes, and CRC-32 of the block body.
_HEADER_FORMAT = "<4sIQQI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


def _file_name(part: int) -> str:
    return f"part-{part:06d}.tokens"


def _encode_block(doc_ids: pa.Array, ranks: np.ndarray, offsets: np.ndarray) -> bytes:
    entries = np.rec.fromarrays(
        [doc_ids.fill_null(0), doc_ids.is_valid(), np.diff(offsets)], _ENTRY_DTYPE
    )
    control, data = encode(ranks)
    body = entries.tobytes() + control + data
    return (
        struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            entries.size,
            ranks.size,
            len(data),
            zlib.crc32(body),
        )
        + body
    )


def _decode_blocks(source: pa.NativeFile) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document entries and token ranks of each block in a file."""
    while header := source.read(_HEADER_BYTES):
        if len(header) < _HEADER_BYTES or not header.startswith(_MAGIC):
            raise ValueError("damaged token file: no block header")
        _, n_docs, n_tokens, data_size, checksum = struct.unpack(_HEADER_FORMAT, header)
        control_start = n_docs * _ENTRY_DTYPE.itemsize
        data_start = control_start + -(-n_tokens // 4)
        body = source.read(data_start + data_size)
        if zlib.crc32(body) != checksum:
            raise ValueError("damaged token file: wrong checksum")
        ranks = decode(body[control_start:data_start], body[data_start:], n_tokens)
        yield np.frombuffer(body, _ENTRY_DTYPE, n_docs), ranks


def _tokenize_documents(
    docs_df: DataFrame, tokenizer_json: str, eod_token_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize each row, returning its ``doc_id`` and packed token ``ids``."""
    encoder_cls = WordEncoder if is_word_level(tokenizer_json) else TextEncoder
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        chunks = split_batches(batches, "text")
        while buffered := list(islice(chunks, _MAX_BUFFERED_CHUNKS)):
            encoder = encoder or encoder_cls(tokenizer_broadcast.value)
            for chunk, (ids, offsets) in zip(
                buffered,
                encoder.encode(to_bytes_list(chunk["text"]) for chunk in buffered),
            ):
                ids_with_eod = pack_sequences(
                    np.insert(ids.astype(id_dtype), offsets[1:], eod_token_id),
                    offsets + np.arange(offsets.size),
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids_with_eod})

    return docs_df.select(doc_id(), text_bytes()).mapInArrow(
        tokenize, "doc_id long, ids binary"
    )


def _count_token_frequencies(
    tokenized_df: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Count each token id across the corpus. At most ``vocab_size`` rows are collected to the driver."""

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in split_batches(batches, "ids"):
            counts += np.bincount(
                unpack_sequences(chunk["ids"], id_dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals_df = (
        tokenized_df.select("ids")
        .mapInArrow(count_partition_tokens, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    frequencies = np.zeros(vocab_size, np.int64)
    totals_table = totals_df.toArrow()
    frequencies[totals_table["id"].to_numpy()] = totals_table["n"].to_numpy()
    return frequencies


def write_token_files(
    docs_df: DataFrame,
    corpus_dir: str,
    tokenizer_path: str,
    eod_token_id: int,
    tokens_per_file: int = 1 << 25,
) -> None:
    """Tokenize documents without truncation, append ``eod_token_id`` to each, and write them sorted by ``doc_id``.

    Null or empty text produces only the end-of-document token. All rows are written, including
    duplicates; rows that share an id are ordered by their tokens, and null ids sort last. Token
    frequency ties are broken by token id. ``corpus_dir`` must not already exist, and executors write
    to it through PyArrow. Each file write is atomic and idempotent across task retries.
    """
    spark = docs_df.sparkSession
    if folders.exists(spark, corpus_dir):
        raise FileExistsError(f"{corpus_dir} already exists")
    root = folders.qualify_path(spark, corpus_dir)
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    vocab_size = (
        max(eod_token_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_dtype = np.min_scalar_type(vocab_size - 1)

    tokenized_df = materialise_to_staging(
        _tokenize_documents(docs_df, tokenizer_json, eod_token_id, id_dtype),
        "token-ids",
    )
    frequencies = _count_token_frequencies(tokenized_df, vocab_size, id_dtype)
    rank_to_id = np.argsort(-frequencies, kind="stable")
    id_to_rank = np.argsort(rank_to_id).astype(np.uint32)
    with ObjectStore(root).create(_RANKING) as sink:
        sink.write(rank_to_id.astype("<u4").tobytes())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        n_docs = 0
        n_tokens = 0
        with ObjectStore(root).create(_file_name(part)) as file:
            for chunk in split_batches(batches, "ids"):
                ids, offsets = unpack_sequences(chunk["ids"], id_dtype)
                file.write(
                    _encode_block(chunk["doc_id"], id_to_rank.take(ids), offsets)
                )
                n_docs, n_tokens = n_docs + chunk.num_rows, n_tokens + ids.size
        yield pa.record_batch(
            {
                "part": pa.array([part], pa.int32()),
                "n_docs": [n_docs],
                "n_tokens": [n_tokens],
            }
        )

    sort_key = F.col("doc_id").asc_nulls_last()
    n_files = max(get_parallelism(spark), -(-int(frequencies.sum()) // tokens_per_file))
    sorted_df = tokenized_df.repartitionByRange(n_files, sort_key).sortWithinPartitions(
        sort_key, "ids"
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    sorted_df.mapInArrow(write_partition, _FILES_SCHEMA).withColumn(
        "start", start_offset
    ).write.parquet(f"{root}/{_MANIFEST}")


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read a corpus directory as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds the original token ids, including the
    end-of-document token, as little-endian uint32 values. Corrupt or truncated files raise an error.
    """
    root = folders.qualify_path(spark, corpus_dir)
    schema = arrow_schema(_DOCUMENTS_SCHEMA)

    def read_file(
        store: ObjectStore, part: int, start: int, n_tokens: int
    ) -> Iterator[pa.RecordBatch]:
        rank_to_id = np.frombuffer(b"".join(store.chunks(_RANKING)), "<u4")
        expected_end = start + n_tokens
        with store.open(_file_name(part)) as file:
            for entries, ranks in _decode_blocks(file):
                doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
                offsets = lengths_to_offsets(entries["n_tokens"])
                columns = [
                    doc_ids,
                    start + offsets[:-1],
                    np.diff(offsets),
                    pack_sequences(rank_to_id.take(ranks), offsets),
                ]
                yield pa.record_batch(columns, schema=schema)
                start += ranks.size
        if start != expected_end:
            raise ValueError(f"damaged token file: {_file_name(part)} lacks blocks")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for manifest_entry in batch.to_pylist():
                yield from read_file(ObjectStore(root), **manifest_entry)

    manifest_df = spark.read.parquet(f"{root}/{_MANIFEST}").select(
        "part", "start", "n_tokens"
    )
    return manifest_df.repartitionById(max(manifest_df.count(), 1), "part").mapInArrow(
        read_files, _DOCUMENTS_SCHEMA
    )
