"""Write pages as WARC 1.1 archives (ISO 28500) and scan possibly corrupt archives for records."""

import base64
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshield.sources.storage import Location, materialize

SUFFIX, PLAIN_SUFFIX = ".warc.gz", ".warc"

_GZIP_MAGIC, _GZIP_FORMAT = b"\x1f\x8b\x08", 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"
_CHECKED_FIELDS = (
    "content-length",
    "warc-block-digest",
    "warc-record-id",
    "warc-target-uri",
)
_MAX_FIELD_NAME_LENGTH = max(map(len, _CHECKED_FIELDS))
_READ_CHUNK_BYTES = 1 << 13
_WINDOW_BYTES = 1 << 22
_ROW_BATCH_SIZE = 512


class StoredRecord(NamedTuple):
    """A byte range of an archive, ``intact`` if it is a record with a valid checksum, length and digest."""

    offset: int
    length: int
    intact: bool
    record_id: str | None = None
    target_uri: str | None = None


class ArchiveFile:
    """A buffered reader that accesses an open file of any size through a sliding window."""

    def __init__(self, file: pa.NativeFile, window_bytes: int = _WINDOW_BYTES):
        self.size = file.size()
        self._file = file
        self._window_bytes = max(window_bytes, _READ_CHUNK_BYTES)
        self._start, self._window = 0, b""

    def pieces(self, start: int, end: int) -> Iterator[bytes]:
        """Yield the bytes from ``start`` to ``end`` in small chunks, stopping early at the end of the file."""
        end = min(end, self.size)
        for chunk_start in range(start, end, _READ_CHUNK_BYTES):
            chunk_end = min(chunk_start + _READ_CHUNK_BYTES, end)
            if chunk_start < self._start or chunk_end > self._start + len(self._window):
                # Keep some preceding bytes buffered, because a located record is re-read to compute its digest.
                self._start = max(
                    chunk_start - (self._window_bytes - _READ_CHUNK_BYTES) // 16, 0
                )
                self._window = self._file.read_at(
                    min(self._window_bytes, self.size - self._start), self._start
                )
            yield self._window[chunk_start - self._start : chunk_end - self._start]

    def find(self, pattern: bytes, start: int) -> int:
        """Return the first offset of ``pattern`` at or after ``start``, or -1 if it is not found."""
        buffer = b""
        for chunk in self.pieces(start, self.size):
            buffer = buffer[-len(pattern) :] + chunk
            start = start + len(chunk)
            if (match_index := buffer.find(pattern)) >= 0:
                return start - len(buffer) + match_index
        return -1


def write_archives(
    pages: DataFrame, output_dir: str, date: str, archive_bytes: int = 32 << 20
) -> DataFrame:
    """Write rows of ``url`` and ``html`` to a new directory as resource records, one gzip member per record.

    Returns ``archive``, ``n_records`` and ``n_bytes`` per file. Each task streams its partition into files of about
    ``archive_bytes``, with no shuffle. Files are written to a temporary path and renamed when complete, and a retried
    task reuses the same final names. A null page is written as empty, a null URL as ``about:blank``, and duplicate
    rows get distinct record ids. Empty input produces an empty directory.
    """
    target = Location(pages.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(output_dir)
    target.make_folder()
    target_uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = FileSystem.from_uri(target_uri)
        chunks = (
            batch[start : start + _ROW_BATCH_SIZE]
            for batch in batches
            for start in range(0, len(batch), _ROW_BATCH_SIZE)
        )
        rows = itertools.chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for file_index, first_row in enumerate(rows):
            name = f"{TaskContext.get().partitionId():06}-{file_index:05}{SUFFIX}"
            temp_path = f"{path}/_{uuid.uuid4().hex}"
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as archive:
                for count, page in enumerate(itertools.chain([first_row], rows), 1):
                    archive.write(
                        _build_gzip_member(
                            page["url"],
                            page["html"] or b"",
                            date,
                            f"{date}/{name}#{count}",
                        )
                    )
                    if (size := archive.tell()) >= archive_bytes:
                        break
            filesystem.move(temp_path, f"{path}/{name}")
            yield pa.record_batch(
                {"archive": [name], "n_records": [count], "n_bytes": [size]}
            )

    content_df = pages.select(F.col("url").cast("binary"), F.col("html").cast("binary"))
    return materialize(
        content_df.mapInArrow(
            write_partition, "archive string, n_records long, n_bytes long"
        )
    )


def scan_archive(file: ArchiveFile, compressed: bool = True) -> Iterator[StoredRecord]:
    """Yield byte ranges covering the whole file: one per record that can be delimited and one per gap around them."""
    marker, read_record = (
        (_GZIP_MAGIC, _read_gzip_member)
        if compressed
        else (_VERSION_PREFIX, _read_uncompressed_record)
    )
    offset = last_end = 0
    while (offset := file.find(marker, offset)) >= 0:
        record = read_record(file, offset)
        if record is None:
            offset += 1
            continue
        if last_end < offset:
            yield StoredRecord(last_end, offset - last_end, False)
        yield record
        offset = last_end = offset + record.length
    if last_end < file.size:
        yield StoredRecord(last_end, file.size - last_end, False)


def _build_gzip_member(
    url: bytes | None, page: bytes, date: str, record_key: str
) -> bytes:
    digest = hashlib.sha256(page).hexdigest()
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_key}/{digest}').urn}>\r\n"
        f"WARC-Date: {date}\r\n"
        f"WARC-Target-URI: {quote(url or b'about:blank', safe=':/?#[]@!$&()*+,;=%')}\r\n"
        f"WARC-Block-Digest: sha256:{digest}\r\n"
        "Content-Type: text/html\r\n"
        f"Content-Length: {len(page)}"
    )
    return zlib.compress(
        _BLANK_LINE.join([header.encode(), page, b""]), zlib.Z_BEST_SPEED, _GZIP_FORMAT
    )


def _read_gzip_member(file: ArchiveFile, start: int) -> StoredRecord | None:
    """Decompress the gzip member at ``start`` incrementally, keeping only a few header fields.

    Returns None if the member is corrupt or truncated.
    """
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    validator = _RecordValidator()
    offset = start
    for chunk in file.pieces(start, file.size):
        try:
            validator.feed(decompressor.decompress(chunk))
        except zlib.error:
            return None
        offset += len(chunk)
        if decompressor.eof:
            return validator.record(start, offset - len(decompressor.unused_data))
    return None


def _read_uncompressed_record(file: ArchiveFile, start: int) -> StoredRecord | None:
    """Read the uncompressed record at ``start``. Returns None unless a blank line follows its declared length."""
    header_validator = _RecordValidator()
    offset = start
    for chunk in file.pieces(start, file.size):
        header_validator.feed(chunk)
        offset += len(chunk)
        if not header_validator.in_header:
            break
    if header_validator.left is None:
        return None
    block_end = offset + header_validator.left
    if b"".join(file.pieces(block_end, block_end + len(_BLANK_LINE))) != _BLANK_LINE:
        return None
    record_validator = _RecordValidator()
    for chunk in file.pieces(start, block_end + len(_BLANK_LINE)):
        record_validator.feed(chunk)
    return record_validator.record(start, block_end + len(_BLANK_LINE))


class _RecordValidator:
    """Validates a streamed record against its ``Content-Length`` and ``WARC-Block-Digest`` headers.

    Once a header with a valid length has been parsed, ``left`` is the number of block bytes remaining.
    """

    def __init__(self):
        self.in_header, self.left = True, None
        self._fields: dict[str, str] = {}
        self._version = None
        self._line = bytearray()
        self._digest = None

    def feed(self, chunk: bytes) -> None:
        offset = 0
        while self.in_header and offset < len(chunk):
            end = chunk.find(b"\n", offset) + 1 or len(chunk)
            if (
                len(self._line) <= _MAX_FIELD_NAME_LENGTH
                or self._name() in _CHECKED_FIELDS
            ):
                self._line += chunk[offset:end]
            if chunk.endswith(b"\n", offset, end):
                self._end_line()
            offset = end
        if self.left is not None:
            if self._digest:
                self._digest.update(chunk[offset : offset + max(self.left, 0)])
            self.left -= len(chunk) - offset

    def record(self, start: int, end: int) -> StoredRecord:
        identifiers = map(self._fields.get, ("warc-record-id", "warc-target-uri"))
        return StoredRecord(start, end - start, self._holds(), *identifiers)

    def _holds(self) -> bool:
        if self.left != -len(_BLANK_LINE) or not self._version.startswith(
            _VERSION_PREFIX
        ):
            return False
        if not self._digest:
            return True
        expected_digest = (
            self._fields["warc-block-digest"].partition(":")[2].rstrip("=").lower()
        )
        actual_digest = self._digest.digest()
        return expected_digest in (
            actual_digest.hex(),
            base64.b32encode(actual_digest).decode().rstrip("=").lower(),
        )

    def _name(self) -> str:
        return (
            self._line[: _MAX_FIELD_NAME_LENGTH + 1]
            .partition(b":")[0]
            .decode(errors="replace")
            .lower()
        )

    def _end_line(self) -> None:
        if self._version is None:
            self._version = self._line
        elif (name := self._name()) in _CHECKED_FIELDS:
            self._fields[name] = (
                self._line.partition(b":")[2].decode(errors="replace").strip()
            )
        elif self._line == b"\r\n":
            self._end_header()
        self._line = bytearray()

    def _end_header(self) -> None:
        self.in_header = False
        length = self._fields.get("content-length", "")
        algorithm = self._fields.get("warc-block-digest", "")
        self.left = int(length) if re.fullmatch("[0-9]{1,20}", length) else None
        if (algorithm := algorithm.partition(":")[0].lower()) in (
            "md5",
            "sha1",
            "sha256",
            "sha512",
        ):
            self._digest = hashlib.new(algorithm)
