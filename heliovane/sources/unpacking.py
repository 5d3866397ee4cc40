"""Decompress raw files on executors. Compression is detected from magic bytes because file names are unreliable."""

import bz2
import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

OK = "ok"
EMPTY = "empty"
NOT_GZIP = "not_gzip"
DAMAGED = "damaged"

GZIP_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)

# Magic bytes of gzip, bzip2 and the checksum sidecar files that Hadoop writes on local file systems.
_GZIP_MAGIC = b"\x1f\x8b"
_BZIP2_MAGIC = b"BZh"
_CHECKSUM_MAGIC = b"crc\0"

_BLOCK_BYTES = 1 << 18


def gzip_status(source: BinaryIO) -> str:
    """Validate a gzip file by fully decompressing it in bounded memory, and return its status."""
    buffered = io.BufferedReader(source)
    if not (header := buffered.peek()).startswith(_GZIP_MAGIC):
        return NOT_GZIP if header else EMPTY
    try:
        with gzip.GzipFile(fileobj=buffered) as reader:
            while reader.read(_BLOCK_BYTES):
                pass
    except GZIP_ERRORS:
        return DAMAGED
    return OK


def _open_decompressed(source: BinaryIO, name: str) -> BinaryIO:
    buffered = io.BufferedReader(source)
    header = buffered.peek()
    if header.startswith(_GZIP_MAGIC):
        return gzip.GzipFile(fileobj=buffered)
    if header.startswith(_BZIP2_MAGIC) and name.endswith(".bz2"):
        return bz2.BZ2File(buffered)
    if header.startswith(_CHECKSUM_MAGIC) and name.endswith(".crc"):
        return io.BytesIO()
    if header and name.endswith(".gz"):
        raise gzip.BadGzipFile("not a gzip file")
    return buffered


def iter_line_blocks(source: BinaryIO, name: str) -> Iterator[list[bytes]]:
    """Yield the lines of a compressed or plain file in blocks of bounded size, splitting on line feeds only."""
    try:
        reader = _open_decompressed(source, name)
        while block := reader.read(_BLOCK_BYTES):
            yield (block + reader.readline()).removesuffix(b"\n").split(b"\n")
    except GZIP_ERRORS as error:
        raise OSError(f"{name} doesn't unpack: {error}") from error
