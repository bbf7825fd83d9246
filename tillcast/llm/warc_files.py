"""Executor-side helpers for streaming a WARC file: shared storage I/O and record framing."""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

GZIP_WBITS = zlib.MAX_WBITS | 16
BLANK_LINE = b"\r\n\r\n"
CHUNK_BYTES = 1 << 20
MAX_HEADER_BYTES = 1 << 24

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a gzip stream of WARC records."""


def open_input_file(path: str) -> BinaryIO:
    """Open a Spark-style path for buffered, seekable reading."""
    fs, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(fs.open_input_file(fs_path), CHUNK_BYTES)


@contextmanager
def created(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, and rename it to ``path`` on success."""
    fs, fs_path = _resolve_filesystem(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    try:
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as file:
            yield file
        fs.move(temp_path, fs_path)
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise


def gzip_members(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Decompress a file in one pass, yielding each record's headers and the record as a separate gzip member."""
    try:
        with gzip.GzipFile(fileobj=file, mode="rb") as stream:
            while raw_header := _read_header(stream):
                headers = _fields(raw_header)
                if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
                    raise CorruptArchiveError("A record has no valid Content-Length.")
                compressor = zlib.compressobj(wbits=GZIP_WBITS)
                parts, remaining = [compressor.compress(raw_header)], int(
                    headers["content-length"]
                )
                while remaining and (chunk := stream.read(min(remaining, CHUNK_BYTES))):
                    parts.append(compressor.compress(chunk))
                    remaining -= len(chunk)
                if stream.read(len(BLANK_LINE)) != BLANK_LINE:
                    raise CorruptArchiveError(
                        "A record does not end where its Content-Length says."
                    )
                yield headers, b"".join(
                    [*parts, compressor.compress(BLANK_LINE), compressor.flush()]
                )
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError(str(error)) from error


def split_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Split a complete record into its parsed headers and payload."""
    raw_header, block = _HEADER_END_PATTERN.split(record, maxsplit=1)
    headers = _fields(raw_header)
    block = block.removesuffix(BLANK_LINE)
    if headers.get("content-type", "").lower().startswith("application/http"):
        return headers, b"".join(_HEADER_END_PATTERN.split(block, maxsplit=1)[1:])
    return headers, block


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including the terminating blank line. Return empty bytes at EOF."""
    raw_header = bytearray()
    while line := stream.readline(MAX_HEADER_BYTES - len(raw_header)):
        is_blank = line in (b"\r\n", b"\n")
        if is_blank and raw_header:
            return bytes(raw_header + line)
        if not is_blank:
            raw_header += line
            if not raw_header.startswith(b"WARC/"):
                raise CorruptArchiveError(
                    "A record does not start with a WARC version."
                )
    if raw_header:
        raise CorruptArchiveError("A record's headers do not end.")
    return b""


def _fields(raw_header: bytes) -> dict[str, str]:
    unfolded = re.sub(rb"\r?\n[ \t]+", b" ", raw_header).decode(errors="replace")
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip(" \t\r") for name, colon, value in pairs if colon}


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path. Arrow needs an escaped URI, and ``s3`` for Hadoop's ``s3a`` and ``s3n``."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
