"""Read possibly corrupt WARC files, either uncompressed or gzipped per record.

A record ends at its declared length or at the end of its gzip member, so a record containing a nested WARC file is not
split. The reader scans for the next record start only if none is found at that offset. As a result, every byte belongs
to exactly one record, corruption does not hide later records, and any byte range can be read by a separate task.
Records in the same gzip member, as in a file compressed as a whole, count as one.
Spark lists the files; tasks stream them through Arrow file systems, one buffer window at a time.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from itertools import groupby
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from frostline.functions.literals import sql_literal
from frostline.operators.placement import skew_safe_left_join, get_shuffle_partitions
from frostline.operators.rows import summarise, union_all
from frostline.runtime import checkpoint
from frostline.sources import files

_WINDOW_BYTES = 1 << 20
_INITIAL_READ_BYTES = 1 << 12
_BLANK_LINE = b"\r\n\r\n"
_WARC_MAGIC = b"WARC/"
_GZIP_WBITS = 31
_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_PLAIN_RECORD_START = re.compile(rb"WARC/(?<=\r\n\r\nWARC/)[01]\.\d\d?\r\n")
_MAX_VERSION_LINE_BYTES = len(b"WARC/0.18\r\n")
_FIELDS = ("content-length", "warc-block-digest", "warc-record-id", "warc-target-uri")


def list_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """List the WARC files under each replica's folder: ``replica``, ``file`` (relative path), ``uri`` and ``bytes``.

    Missing folders and empty files are skipped.
    """
    listings = [
        spark.sql("SELECT '' AS replica, '' AS file, '' AS uri, 0L AS bytes LIMIT 0")
    ]
    for replica, folder in folders.items():
        if files.exists(spark, folder):
            root = unquote(urlsplit(files.qualify_path(spark, folder)).path).rstrip("/")
            warc_files = spark.read.load(
                folder,
                "binaryFile",
                recursiveFileLookup=True,
                pathGlobFilter="*.{warc,warc.gz}",
            )
            relative_path = f"substring(regexp_replace(path, '^[^:/]+:(//[^/]*)?', ''), {len(root) + 2})"
            key_exprs = (
                f"{sql_literal(replica)} AS replica",
                f"{relative_path} AS file",
            )
            listings.append(
                warc_files.selectExpr(
                    *key_exprs, "_metadata.file_path AS uri", "length AS bytes"
                )
            )
    return union_all(listings)


def hash_records(listing: DataFrame, split_bytes: int = 128 << 20) -> DataFrame:
    """Return each record's ``replica``, ``file``, ``offset``, ``length`` and SHA-256 ``digest`` of its raw bytes."""
    schema = pa.schema(
        {
            "replica": pa.string(),
            "file": pa.string(),
            "offset": pa.int64(),
            "length": pa.int64(),
            "digest": pa.string(),
        }
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            with _open(split["uri"]) as stream:
                record_rows = list(
                    _split_records(
                        stream,
                        split["uri"].endswith(".gz"),
                        split["start"],
                        split["start"] + split_bytes,
                    )
                )
            if record_rows:
                key_columns = [
                    [split[name]] * len(record_rows) for name in ("replica", "file")
                ]
                yield pa.record_batch(
                    [*key_columns, *map(list, zip(*record_rows))], schema=schema
                )

    splits = listing.selectExpr(
        "replica",
        "file",
        "uri",
        f"explode(sequence(0L, bytes - 1, {split_bytes}L)) AS start",
    )
    repartitioned = splits.repartition(
        get_shuffle_partitions(listing.sparkSession), "uri", "start"
    )
    records = repartitioned.mapInArrow(
        read_splits,
        "replica string, file string, offset bigint, length bigint, digest string",
    )
    return _drop_nested_records(
        checkpoint(records.selectExpr("*", f"offset DIV {split_bytes} AS split"))
    )


def _drop_nested_records(records: DataFrame) -> DataFrame:
    """Drop nested records that were read as top-level because a split started inside the enclosing record."""
    key = ["replica", "file", "split"]
    preceding_window = "PARTITION BY replica, file ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    spans = summarise(
        records, key, "min(offset) AS first", "max(offset + length) AS last"
    )
    overlaps = spans.selectExpr(
        *key, "first", f"max(last) OVER ({preceding_window}) AS covered"
    ).filter("covered > first")
    joined = skew_safe_left_join(
        records, checkpoint(overlaps), key, "offset", "64 + octet_length(file)"
    )
    return joined.filter("offset >= coalesce(covered, 0)").select(
        "replica", "file", "offset", "length", "digest"
    )


def inspect_records(records: DataFrame) -> DataFrame:
    """Read the bytes at each row's ``uri``, ``offset`` and ``length``; add ``intact``, ``record_id``, ``target_uri``.

    A record is intact if it decompresses and matches its declared length and its block digest, if present.
    """
    result_schema = pa.schema(
        {"intact": pa.bool_(), "record_id": pa.string(), "target_uri": pa.string()}
    )

    def inspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for uri, rows in groupby(
                batch.select(["uri", "offset", "length"]).to_pylist(),
                lambda row: row["uri"],
            ):
                with _open(uri) as stream:
                    archive = _ArchiveReader(stream, uri.endswith(".gz"))
                    results += [
                        _verify_record(
                            archive.content(
                                row["offset"], row["offset"] + row["length"]
                            )
                        )
                        for row in rows
                    ]
            columns = pa.RecordBatch.from_pylist(results, result_schema).columns
            yield pa.record_batch(
                [*batch.columns, *columns], [*batch.schema.names, *result_schema.names]
            )

    return records.mapInArrow(
        inspect,
        f"{records.schema.toDDL()}, intact boolean, record_id string, target_uri string",
    )


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = files.resolve_arrow_path(uri)
    return filesystem.open_input_file(path)


class _ChunkStream(io.RawIOBase):
    """A readable stream over an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


class _ArchiveReader:
    """A reader for a single WARC file, backed by a sliding buffer window."""

    def __init__(self, stream: pa.NativeFile, packed: bool) -> None:
        self._stream = stream
        self._packed = packed
        self.size = stream.size()
        self._base, self._window = 0, b""

    def stored(self, start: int, end: int) -> Iterator[bytes]:
        """Return the raw bytes of a range in bounded-size chunks."""
        return (self._read(*read_range) for read_range in _iter_read_ranges(start, end))

    def content(self, start: int, end: int) -> io.BufferedReader:
        """Stream a decompressed range. Reads raise ``zlib.error`` if gzip data is not exactly one complete member."""
        chunks = self.stored(start, end)
        return io.BufferedReader(
            _ChunkStream(_decompress_chunks(chunks) if self._packed else chunks)
        )

    def next_start(self, start: int, end: int) -> int:
        """Return the offset of the first candidate record start in a range, or ``end`` if there is none."""
        for chunk_start, chunk_end in _iter_read_ranges(start, end):
            base = max(chunk_start - len(_BLANK_LINE), 0)
            data = self._read(base, chunk_end + _MAX_VERSION_LINE_BYTES)
            for match in (
                _GZIP_MAGIC if self._packed else _PLAIN_RECORD_START
            ).finditer(data, chunk_start - base):
                with suppress(zlib.error):
                    offset = base + match.start()
                    if offset < chunk_end and self._opening(offset) == _WARC_MAGIC:
                        return offset
        return end

    def record_end(self, offset: int) -> int:
        """Return the record's declared end if another record or EOF follows it, otherwise the next record start."""
        with suppress(zlib.error, KeyError, ValueError):
            end = self._member_end(offset) if self._packed else self._stated_end(offset)
            if end == self.size or (
                offset < end < self.size and self.next_start(end, end + 1) == end
            ):
                return end
        return self.next_start(offset + 1, self.size)

    def _opening(self, offset: int) -> bytes:
        if not self._packed:
            return self._read(offset, offset + len(_WARC_MAGIC))
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        prefix = b""
        chunks = self.stored(offset, self.size)
        while (
            len(prefix) < len(_WARC_MAGIC)
            and not decompressor.eof
            and (chunk := next(chunks, None))
        ):
            prefix += decompressor.decompress(chunk, len(_WARC_MAGIC) - len(prefix))
        return prefix

    def _stated_end(self, offset: int) -> int:
        fields, header_bytes = _parse_header(self.content(offset, self.size))
        return offset + header_bytes + int(fields["content-length"]) + len(_BLANK_LINE)

    def _member_end(self, offset: int) -> int:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        for chunk in self.stored(offset, self.size):
            offset += len(chunk)
            while chunk and not decompressor.eof:
                decompressor.decompress(chunk, _WINDOW_BYTES)
                chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                return offset - len(decompressor.unused_data)
        raise zlib.error("the member is cut off")

    def _read(self, start: int, end: int) -> bytes:
        if start < self._base or min(end, self.size) > self._base + len(self._window):
            self._base, self._window = start, self._stream.read_at(
                max(end - start, _WINDOW_BYTES), start
            )
        return self._window[start - self._base : end - self._base]


def _iter_read_ranges(start: int, end: int) -> Iterator[tuple[int, int]]:
    """Yield subranges that double in size up to the window size, so short records need only short reads."""
    read_size = min(_INITIAL_READ_BYTES, _WINDOW_BYTES)
    while start < end:
        yield start, min(start + read_size, end)
        start = start + read_size
        read_size = min(2 * read_size, _WINDOW_BYTES)


def _split_records(
    stream: pa.NativeFile, packed: bool, start: int, end: int
) -> Iterator[tuple[int, int, str]]:
    """Yield (offset, length, digest) for each record with ``start <= offset < end``. Offset 0 always starts one."""
    archive = _ArchiveReader(stream, packed)
    end = min(end, archive.size)
    offset = archive.next_start(start, end) if start else 0
    while offset < end:
        next_offset = archive.record_end(offset)
        digest = hashlib.sha256()
        for chunk in archive.stored(offset, next_offset):
            digest.update(chunk)
        yield offset, next_offset - offset, digest.hexdigest()
        offset = next_offset


def _decompress_chunks(chunks: Iterator[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _WINDOW_BYTES)
            if decompressor.unused_data:
                raise zlib.error("bytes follow the member")
            chunk = decompressor.unconsumed_tail
    if not decompressor.eof:
        raise zlib.error("the member is cut off")


def _parse_header(content: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Parse a header of any size and return its ``_FIELDS`` and byte length. Other fields are skipped in chunks."""
    if content.read(len(_WARC_MAGIC)) != _WARC_MAGIC:
        raise ValueError("no record begins here")
    fields = {}
    length = len(_WARC_MAGIC)
    name = ""
    is_mid_line = True
    while chunk := content.readline(_WINDOW_BYTES):
        length, value = length + len(chunk), chunk
        if not is_mid_line:
            if chunk == b"\r\n":
                return {
                    key: b"".join(parts).decode(errors="replace").strip()
                    for key, parts in fields.items()
                }, length
            raw_name, _, value = chunk.partition(b":")
            name = raw_name.decode("latin-1").lower()
            fields.pop(name, None)
        if name in _FIELDS:
            fields.setdefault(name, []).append(value)
        is_mid_line = not chunk.endswith(b"\n")
    raise ValueError("the header has no end")


def _block_is_intact(content: io.BufferedReader, fields: dict[str, str]) -> bool:
    algorithm, _, expected_digest = fields.get(
        "warc-block-digest", "sha256:"
    ).partition(":")
    hasher = hashlib.new(algorithm.lower().replace("-", ""))
    remaining = int(fields["content-length"])
    while remaining > 0 and (chunk := content.read(min(remaining, _WINDOW_BYTES))):
        hasher.update(chunk)
        remaining -= len(chunk)
    valid_digests = (
        "",
        hasher.hexdigest(),
        base64.b32encode(hasher.digest()).decode().rstrip("=").lower(),
    )
    return (
        not remaining
        and content.read(len(_BLANK_LINE)) == _BLANK_LINE
        and expected_digest.rstrip("= ").lower() in valid_digests
    )


def _verify_record(content: io.BufferedReader) -> dict[str, bool | str | None]:
    fields = {}
    try:
        fields, _ = _parse_header(content)
        intact = _block_is_intact(content, fields)
        while intact and content.peek(1):
            intact = _block_is_intact(content, _parse_header(content)[0])
    except (zlib.error, KeyError, ValueError):
        intact = False
    return {
        "intact": intact,
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
    }
