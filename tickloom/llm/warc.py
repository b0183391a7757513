"""Parse, read and write WARC records (ISO 28500). DataFrames store each record as a single binary value."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.columns import CHUNK_SIZE

RECORD_END = b"\r\n\r\n"

_HEADER_END = re.compile(rb"\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_LENGTH = re.compile(r"[0-9]{1,10}")
_DIGEST_NAMES = ("md5", "sha1", "sha256", "sha512")


class Message(NamedTuple):
    """A WARC or HTTP message: a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Split headers from the body at the first blank line. If there is none, treat all input as headers."""
        separator = _HEADER_END.search(data)
        header, body = (
            (data[: separator.start()], data[separator.end() :])
            if separator
            else (data, b"")
        )
        try:
            text = header.decode()
        except UnicodeDecodeError:
            text = header.decode("latin-1")
        first_line, *lines = _HEADER_FOLD.sub(" ", text).split("\n")
        fields = (line.partition(":") for line in lines)
        return cls(
            first_line.strip(),
            [(name.strip(), value.strip()) for name, colon, value in fields if colon],
            body,
        )

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_record(data: bytes) -> Message | None:
    """Parse a WARC record with its content block as the body. Return None if it is malformed or truncated."""
    record = Message.parse(data)
    length = _block_length(record)
    return (
        None
        if length is None or length > len(record.body)
        else record._replace(body=record.body[:length])
    )


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding ``Content-Length``."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b%b" % (
        header.encode(),
        len(block),
        block,
        RECORD_END,
    )


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: base32-encoded SHA-1 with an algorithm prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def verify_digest(labeled_digest: str | None, data: bytes) -> bool | None:
    """Check data against a hex or base32 digest. Return None if the digest is missing or its algorithm unsupported."""
    algorithm, _, expected = (labeled_digest or "").lower().partition(":")
    if algorithm not in _DIGEST_NAMES:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``file`` and ``record`` columns, one row per record.

    Each file must fit in a task's memory as stored; decompression is streamed. To make data loss visible, stray
    bytes between records and truncated records get their own rows, and a decompression error ends the file with
    a null record.
    """

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                for records in _batch_records(_iter_file_records(content.as_buffer())):
                    yield pa.record_batch(
                        {
                            "file": [name] * len(records),
                            "record": pa.array(records, pa.binary()),
                        }
                    )

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files.select("path", "content").mapInArrow(
        split_archives, "file string, record binary"
    )


def write_warc(
    records: DataFrame, path: str, compression: str = "gzip", record_col: str = "record"
) -> None:
    """Write non-null records to a new directory, one archive per partition, using Spark's commit protocol."""
    without_terminator = F.substring(
        record_col, 1, F.length(record_col) - len(RECORD_END)
    ).cast("string")
    lines = records.filter(F.col(record_col).isNotNull()).select(without_terminator)
    lines.write.text(path, compression=compression, lineSep=RECORD_END.decode())


def _block_length(record: Message) -> int | None:
    length = record.by_name().get("content-length", "")
    return (
        int(length)
        if record.first_line.startswith("WARC/") and _LENGTH.fullmatch(length)
        else None
    )


def _iter_file_records(content: pa.Buffer) -> Iterator[bytes | None]:
    stream = io.BufferedReader(pa.BufferReader(content))
    try:
        yield from _iter_stream_records(
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == b"\x1f\x8b"
            else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _iter_stream_records(stream: BinaryIO) -> Iterator[bytes]:
    lines: list[bytes] = []
    for line in stream:
        if lines and line.startswith(b"WARC/"):
            yield b"".join(lines)
            lines = []
        if line.strip():
            lines.append(line)
        elif lines:
            header, lines = b"".join([*lines, line]), []
            length = _block_length(Message.parse(header))
            block = stream.read(length or 0)
            yield header + block + (RECORD_END if len(block) == length else b"")
    if lines:
        yield b"".join(lines)


def _batch_records(records: Iterator[bytes | None]) -> Iterator[list[bytes | None]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record or b"")
        if batch_bytes >= CHUNK_SIZE:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
