"""Read and write WARC (ISO 28500) files as DataFrames with one row per record.

Each record has two columns: ``head``, the version and header lines as text, and ``block``, the
content bytes. Records are read without reordering or rewriting their contents.
"""

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    conv,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sha1,
    substring,
    translate,
    url_decode,
    when,
)

from quotemill.llm.batches import iter_batch_slices
from quotemill.llm.task_files import SharedFolder, attempt_name, open_file
from quotemill.sources.files import Folder

# Base32 alphabets: the one used by Spark's conv(), and the RFC 4648 one used by WARC digests.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_LENGTH = re.compile(rb"^content-length:[ \t]*(\d+)\s*$", re.IGNORECASE | re.MULTILINE)
_CHUNK_BYTES = 1 << 22


def field(name: str, head: Column | str = "head") -> Column:
    """Extract a header value by case-insensitive name, or null if it is missing."""
    pattern = rf"\n\Q{name}\E:[ \t]*([^\r\n]*)"
    # Try a case-sensitive search first: it can skip ahead and is several times faster.
    matches = (regexp_extract(head, flags + pattern, 1) for flags in ("", "(?i)"))
    return rtrim(coalesce(*(nullif(value, lit("")) for value in matches)))


def parse_header_fields(head: Column | str = "head") -> Column:
    """Parse headers after the first line into (name, value) structs, in order, with duplicates."""
    is_folded = contains(head, lit("\n ")) | contains(head, lit("\n\t"))
    unfolded = coalesce(
        when(is_folded, regexp_replace(head, r"\r?\n[ \t]+", " ")), head
    )
    pattern = lit(r"\n([^:\r\n]+):[ \t]*([^\r\n]*)")
    names, values = (regexp_extract_all(unfolded, pattern, group) for group in (1, 2))
    return arrays_zip(names.alias("name"), values.alias("value"))


def digest(data: Column | str) -> Column:
    """Compute the SHA-1 digest of ``data`` in WARC header format."""
    return format_digest(sha1(data))


def format_digest(hex_digest: Column | str) -> Column:
    """Convert a hexadecimal SHA-1 digest to the WARC ``sha1:<base32>`` format."""
    hex_chunks = (substring(hex_digest, start, 10) for start in range(1, 41, 10))
    digits = concat(*(lpad(conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks))
    base32_digest = translate(digits, _CONV_DIGITS, _BASE32_DIGITS)
    return concat(lit("sha1:"), base32_digest)


def record_id(name: Column) -> Column:
    """Build a name-based UUID, so record ids are stable across task retries and reruns."""
    spans = (1, 8), (9, 4), (14, 3), (18, 3), (21, 12)
    groups = [substring(sha1(name), *span) for span in spans]
    prefixes = map(lit, ["<urn:uuid:", "-", "-5", "-8", "-"])
    return concat(*chain.from_iterable(zip(prefixes, groups, strict=True)), lit(">"))


def _remove_line_breaks(value: Column) -> Column:
    return replace(replace(value.cast("string"), lit("\r")), lit("\n"), lit(" "))


def make_head(headers: Mapping[str, Column], block: Column | str = "block") -> Column:
    """Build a record's ``head`` from the non-null headers plus the block digest and length."""
    headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": length(block),
    }
    lines = (
        concat(lit(f"{name}: "), _remove_line_breaks(value))
        for name, value in headers.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines)


class _GzipMemberReader(io.RawIOBase):
    """Decompresses multi-member gzip. Much faster than ``gzip.GzipFile`` for small members."""

    def __init__(self, compressed_stream: io.BufferedIOBase) -> None:
        self._packed = compressed_stream
        self._pending = b""
        self._member = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            data := self._pending or self._packed.read(io.DEFAULT_BUFFER_SIZE)
        ) or self._member:
            member = self._member or zlib.decompressobj(wbits=31)
            decompressed = member.decompress(data, len(buffer))
            self._pending = member.unused_data if member.eof else member.unconsumed_tail
            self._member = None if member.eof else member
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if self._member and not data:
                raise zlib.error("The last member is cut off")
        return 0


def parse_records(
    stream: io.BufferedIOBase,
) -> Iterator[tuple[bytes, bytes, str | None]]:
    """Yield ``(head, block, error)`` for each record, continuing past malformed records."""
    lines = iter(partial(stream.readline, _CHUNK_BYTES), b"")
    try:
        for version_line in lines:
            if not version_line.startswith(b"WARC/"):
                continue
            head = bytearray(version_line)
            while (line := next(lines, b"")).strip():
                head += line
            head = bytes(head.rstrip(b"\r\n"))
            if not (length_match := _LENGTH.search(head)):
                yield head, b"", "no length"
                continue
            chunks, remaining_bytes = [], int(length_match[1])
            while chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES)):
                chunks.append(chunk)
                remaining_bytes -= len(chunk)
            yield head, b"".join(chunks), "cut off" if remaining_bytes else None
    except zlib.error:
        yield b"", b"", "damaged gzip"


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        fields = dict(
            file=pa.string(), head=pa.string(), block=pa.binary(), error=pa.string()
        )
        return pa.record_batch(list(zip(*rows, strict=True)), schema=pa.schema(fields))

    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch[0].to_pylist() for batch in batches):
        with open_file(uri) as file:
            stream = raw = io.BufferedReader(file, _CHUNK_BYTES)
            if raw.peek(2).startswith(b"\x1f\x8b"):
                stream = io.BufferedReader(_GzipMemberReader(raw), _CHUNK_BYTES)
            for head, block, error in parse_records(stream):
                rows.append((uri, head.decode(errors="replace"), block, error))
                buffered_bytes += len(head) + len(block)
                if buffered_bytes >= _CHUNK_BYTES:
                    yield to_record_batch(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield to_record_batch(rows)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Stream plain or gzipped WARC files into ``file``, ``head``, ``block`` and ``error`` columns.

    ``path`` is a file, folder or glob pattern. For ``write_warc`` output, only committed files are
    read. ``error`` is null unless a record has no Content-Length or is truncated, or the rest of
    its file cannot be decompressed.
    """
    folder = SharedFolder.at(spark, path)
    if Folder(spark, folder.manifest).exists():
        manifest = spark.read.schema("file string").parquet(folder.manifest)
        files = manifest.select(concat(lit(f"{folder.address}/"), "file"))
    else:
        escaped_path = replace("path", lit("+"), lit("%2B"))
        files = (
            spark.read.format("binaryFile").load(path).select(url_decode(escaped_path))
        )
    return (
        files.toDF("file")
        .repartition(max(files.count(), 1))
        .mapInArrow(_read_files, "file string, head string, block binary, error string")
    )


def _write_files(
    folder: SharedFolder, file_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    prefix = attempt_name()
    file_counter = count()
    file_names = []
    open_files = {}
    for batch in batches:
        for rows in iter_batch_slices(batch["block"], _CHUNK_BYTES):
            for suffix, head, block in zip(
                *(c.to_numpy(False) for c in batch[rows]), strict=True
            ):
                if suffix not in open_files:
                    file_names.append(f"{prefix}-{next(file_counter):04d}.{suffix}.gz")
                    open_files[suffix] = folder.create(file_names[-1])
                record = b"\r\n\r\n".join([head, block, b""])
                open_files[suffix].write(zlib.compress(record, level, wbits=31))
                if open_files[suffix].tell() >= file_bytes:
                    open_files.pop(suffix).close()
    for file in open_files.values():
        file.close()
    yield pa.record_batch({"file": pa.array(file_names, pa.string())})


def write_warc(
    records: DataFrame,
    path: str,
    suffix: Column | None = None,
    file_bytes: int = 1 << 30,
    level: int = 1,
) -> None:
    """Write one gzip member per record, rolling over to a new file at about ``file_bytes``.

    Each ``suffix`` value gets separate files. Rows with a null ``head`` are dropped, and a null
    ``block`` is written as empty. Does not shuffle. Fails if ``path`` already has a manifest.
    """
    folder = SharedFolder.at(records.sparkSession, path)
    valid_records = records.where(col("head").isNotNull()).select(
        (lit("warc") if suffix is None else suffix).alias("suffix"),
        col("head").cast("binary"),
        coalesce("block", lit(b"")).alias("block"),
    )
    manifest = valid_records.mapInArrow(
        partial(_write_files, folder, file_bytes, level), "file string"
    )
    manifest.write.parquet(folder.manifest)
