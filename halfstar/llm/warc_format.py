"""Serialise and parse WARC records (ISO 28500), reading headers before payloads.

A compressed file is a series of gzip members, normally one per record. Members written here store
their sizes in the gzip extra field `sl`, so a reader can seek past filtered-out records. Other
members must be decompressed to find their end, but the output is discarded incrementally.

A record is valid only if it ends at its declared length. Reading can resume at the next version
line after an invalid record, or at the next member after a decompression error.
"""

import io
import re
import struct
import sys
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from functools import partial
from typing import BinaryIO, NamedTuple

END_OF_RECORD = b"\r\n\r\n"
# Larger payloads have their length validated before loading, so that a bad length can't exhaust memory.
TRUSTED_BYTES = 1 << 25
# Use a lower limit after an error, since a file with one bad length often has many.
TRUSTED_BYTES_AFTER_ERROR = 1 << 16

_GZIP_MAGIC = b"\x1f\x8b"
# The fixed gzip header, and the prefix of an extra field holding only the compressed and uncompressed sizes.
_GZIP_START = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff"
_SIZES_FIELD = b"\x0c\0sl\x08\0"
_HEADER_BYTES = len(_GZIP_START + _SIZES_FIELD) + 8
_LINE_STEP, _BLOCK_STEP = 1 << 9, 1 << 16
_CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f\x7f]")
_VERSION = b"WARC/"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?[ \r]{0,2}\n")
_VERSION_LINE_BYTES = 12
_HTTP_STATUS = re.compile(r"HTTP/[\d.]+ +(\d{3})\b", re.ASCII)
_HTTP_MEDIA_TYPE = re.compile(
    r"\ncontent-type:[ \t]*([^\s;]+)", re.ASCII | re.IGNORECASE
)


class Record(NamedTuple):
    """A fully or partially parsed WARC record. `offset` is a valid position to start reading from.

    For HTTP messages, `payload` is the body after `http_headers`. Otherwise, it is the entire content block.
    """

    offset: int
    headers: dict[str, str]
    http_headers: str | None = None
    payload: bytes | None = None

    @property
    def http_status(self) -> int | None:
        """The status code of an HTTP response."""
        return (
            int(match[1])
            if (match := _HTTP_STATUS.match(self.http_headers or ""))
            else None
        )

    @property
    def media_type(self) -> str | None:
        """The first HTTP content type, in lower case and without parameters."""
        return (
            match[1].lower()
            if (match := _HTTP_MEDIA_TYPE.search(self.http_headers or ""))
            else None
        )


class CorruptRecord(NamedTuple):
    """A parse failure at `offset`. In a compressed file, `offset` is the start of the gzip member."""

    offset: int
    reason: str


class _InvalidRecordError(Exception):
    """Raised when other data appears where a record should start. Arguments are the offset and the bytes read."""


class _UnrecoverableHeadersError(ValueError):
    """Raised when headers are truncated or lack a length. Any record starting inside them would also fail."""


def serialise_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialise one record, percent-encoding control characters that could terminate a header early."""
    lines = (
        f"{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    escaped = (
        _CONTROL_CHARACTERS.sub(lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    return (
        "\r\n".join(["WARC/1.1", *escaped]).encode()
        + END_OF_RECORD
        + block
        + END_OF_RECORD
    )


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its sizes in the header."""
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    sizes = struct.pack("<II", _HEADER_BYTES + len(compressed) + 8, len(record))
    return (
        _GZIP_START
        + _SIZES_FIELD
        + sizes
        + compressed
        + struct.pack("<II", zlib.crc32(record), len(record))
    )


class _PlainStream:
    """Reader for an uncompressed file."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._size = file.seek(0, io.SEEK_END)
        self.line = file.readline

    def position(self, lookback: int = 0) -> tuple[int, bool]:
        """Return the file offset of the last `lookback` bytes read, and whether reading can start there."""
        return self._file.tell() - lookback, True

    def bookmark(self) -> Callable[[], object]:
        """Return a single-use callback that rewinds the stream to the current position."""
        return partial(self._file.seek, self._file.tell())

    def read(self, size: int) -> bytes:
        return self._file.read(size)

    def skip(self, size: int) -> bool:
        target = self._file.tell() + size
        return self._file.seek(min(target, self._size)) == target

    def verify(self) -> None:
        """Do nothing, as uncompressed files have no checksum."""


class _GzipStream:
    """Reader that lazily decompresses a multi-member gzip file."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._buffer = io.BytesIO()
        self._inflater = None
        self._start = self._inflated = 0
        self._sizes: tuple[int, int] | None = None
        # Uncompressed offsets of the current member's start and of EOF (-1 until a read reaches it).
        self._earlier, self._end = 0, -1

    def _open_member(self) -> bool:
        self._earlier += self._inflated
        self._start, header = self._file.tell(), self._file.read(_HEADER_BYTES)
        self._file.seek(self._start)
        has_sizes = (
            len(header) == _HEADER_BYTES
            and header[3] & 4
            and header.startswith(_SIZES_FIELD, len(_GZIP_START))
        )
        self._sizes = struct.unpack("<II", header[-8:]) if has_sizes else None
        self._inflater, self._inflated = (
            zlib.decompressobj(zlib.MAX_WBITS | 16) if header else None
        ), 0
        return bool(header)

    def _refill(self, size: int, across_members: bool = True) -> bool:
        """Refill the exhausted buffer with up to `size` bytes. Return False if no data remains."""
        while self._inflater or (across_members and self._open_member()):
            compressed = self._inflater.unconsumed_tail or self._file.read(
                max(size, _LINE_STEP)
            )
            data = self._inflater.decompress(compressed, size)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
                self._inflater = None
            elif not compressed and not data:
                self._end = self._earlier + self._inflated
                raise zlib.error("the file ends inside it")
            if data:
                self._buffer, self._inflated = io.BytesIO(data), self._inflated + len(
                    data
                )
                return True
        return False

    def _unread(self) -> int:
        return len(self._buffer.getvalue()) - self._buffer.tell()

    def position(self, lookback: int = 0) -> tuple[int, bool]:
        return self._start, self._inflated - self._unread() == lookback

    def bookmark(self) -> Callable[[], object]:
        state = vars(self) | {"_inflater": self._inflater and self._inflater.copy()}
        file_offset = self._file.tell()
        buffer_offset = self._buffer.tell()

        def rewind() -> None:
            vars(self).update(state, _end=self._end)
            self._file.seek(file_offset)
            self._buffer.seek(buffer_offset)

        return rewind

    def verify(self) -> None:
        """Verify the checksum if the current member ends at this position."""
        if not self._unread():
            self._refill(_LINE_STEP, across_members=False)

    def leave_member(self, end: int) -> None:
        """Seek to the next candidate gzip member header before `end`."""
        self._file.seek(
            next(
                _find_marker_offsets(_GZIP_START[:3], self._file, self._start + 1, end),
                end,
            )
        )
        self._buffer, self._inflater = io.BytesIO(), None
        # The skipped data has an unknown uncompressed size, so move the offset past any recorded EOF.
        self._earlier += sys.maxsize

    def line(self, limit: int = sys.maxsize) -> bytes:
        line = bytearray(self._buffer.readline(limit))
        while (
            not line.endswith(b"\n")
            and len(line) < limit
            and self._refill(_LINE_STEP + len(line))
        ):
            line += self._buffer.readline(limit - len(line))
        return bytes(line)

    def _pieces(self, size: int) -> Iterator[bytes]:
        while True:
            yield (chunk := self._buffer.read(size))
            if not (size := size - len(chunk)) or not self._refill(
                min(size, _BLOCK_STEP)
            ):
                return

    def read(self, size: int) -> bytes:
        return b"".join(self._pieces(size))

    def skip(self, size: int) -> bool:
        size -= len(self._buffer.read(size))
        if (
            (uncompressed_offset := self._earlier + self._inflated)
            <= self._end
            < uncompressed_offset + size
        ):
            return False
        if (
            size
            and self._sizes
            and self._sizes[1] == self._inflated + size + len(END_OF_RECORD)
        ):
            file_offset = self._file.tell()
            # Validate the declared sizes against the uncompressed size in the gzip trailer.
            self._file.seek(self._start + max(self._sizes[0] - 4, 0))
            if int.from_bytes(self._file.read(4), "little") == self._sizes[1]:
                self._buffer, self._inflater, self._inflated = (
                    io.BytesIO(END_OF_RECORD),
                    None,
                    self._sizes[1],
                )
                return True
            self._file.seek(file_offset)
        if (skipped := sum(map(len, self._pieces(size)))) < size:
            self._end = uncompressed_offset + skipped
        return skipped == size


def _read_headers(stream: _PlainStream | _GzipStream) -> dict[str, str]:
    """Parse headers into a dict by lower-case name, joining folded lines with spaces and repeats with commas."""
    value_parts, name = {}, ""
    while (line := stream.line().decode(errors="replace")).strip("\r\n"):
        if line[0] in " \t" and name:
            value_parts[name] += " ", line.strip()
        else:
            name, _, value = line.partition(":")
            if (name := name.strip().lower()) == "warc-type" and name in value_parts:
                raise ValueError("the headers run into those of another record")
            value_parts.setdefault(name, []).extend((", ", value.strip(" \t\r\n")))
    if not line:
        raise _UnrecoverableHeadersError("the record is cut off")
    headers = {name: "".join(parts[1:]) for name, parts in value_parts.items()}
    if (
        not (length := headers.get("content-length", "")).isdecimal()
        or len(length.lstrip("0")) > 18
    ):
        raise (ValueError if length else _UnrecoverableHeadersError)(
            "the record has no valid length"
        )
    return headers


def _read_http_headers(stream: _PlainStream | _GzipStream, size: int) -> bytes:
    """Read the headers of an HTTP message of `size` bytes, including the terminating blank line."""
    header_bytes = bytearray(line := stream.line(size))
    while line and len(header_bytes) < size:
        header_bytes += (line := stream.line(size - len(header_bytes)))
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header_bytes)


def _finish_record(
    stream: _PlainStream | _GzipStream, size: int, keep: bool, trusted_bytes: int = 0
) -> bytes | None:
    """Consume a block's remaining `size` bytes and the record terminator. Return the payload if `keep` is set."""
    if keep and size > trusted_bytes:
        rewind = stream.bookmark()
        _finish_record(stream, size, keep=False)
        rewind()
    payload = stream.read(size) if keep else None
    if not (len(payload) == size if keep else stream.skip(size)):
        raise ValueError("the record is cut off")
    if stream.line(2) not in (b"\r\n", b"\n", b""):
        raise ValueError("the record doesn't end where its length says")
    stream.verify()
    # Some writers omit the second line ending.
    rewind = stream.bookmark()
    if (next_line := stream.line(_VERSION_LINE_BYTES)).strip():
        if not _VERSION_LINE.match(next_line):
            raise ValueError("the record doesn't end where its length says")
        rewind()
    stream.verify()
    return payload


def _find_version_line(
    stream: _PlainStream | _GzipStream, end: int, resync: bool, pushback: bytes
) -> int | None:
    """Read through the next version line that starts before `end`, and return its length.

    Unless `resync` is set, it must be the first non-blank line. The search starts with `pushback`,
    which holds bytes already consumed from the stream.
    """
    tail = b""
    while line := pushback or stream.line(
        _BLOCK_STEP if resync else _VERSION_LINE_BYTES
    ):
        tail = (tail + line)[-_VERSION_LINE_BYTES:]
        pushback = b""
        match = _VERSION_LINE.search(tail) if resync else _VERSION_LINE.match(line)
        if stream.position(len(match[0] if match else line))[0] >= end:
            break
        if match:
            return len(match[0])
        if not (resync or line.isspace()):
            raise _InvalidRecordError(stream.position(len(line))[0], line)
    return None


def _find_marker_offsets(
    marker: bytes, file: BinaryIO, start: int, end: int
) -> Iterator[int]:
    for block_start in range(start, end, _BLOCK_STEP):
        file.seek(block_start)
        data = file.read(min(_BLOCK_STEP, end - block_start) + len(marker) - 1)
        yield from (
            block_start + match.start()
            for match in re.finditer(re.escape(marker), data)
        )


def _is_compressed(file: BinaryIO, scan: bool = False) -> bool:
    """Detect gzip by its magic bytes. With `scan`, also search inside the file if both ends are inconclusive."""
    size = file.seek(0, io.SEEK_END)
    file.seek(max(size - len(END_OF_RECORD), 0))
    has_plain_terminator = file.read() == END_OF_RECORD
    file.seek(0)
    prefix = file.read(len(_VERSION))
    if (
        scan
        and not has_plain_terminator
        and not prefix.startswith((_GZIP_MAGIC, _VERSION))
    ):
        for start in _find_marker_offsets(_GZIP_START[:3], file, 0, size):
            file.seek(start)
            with suppress(zlib.error):
                if _GzipStream(file).read(len(_VERSION)) == _VERSION:
                    return True
    return prefix.startswith(_GZIP_MAGIC)


def read_records(
    file: BinaryIO,
    start: int,
    end: int,
    warc_filter: Callable[[Record], bool] = bool,
    http_filter: Callable[[Record], bool] = bool,
    with_payloads: bool = True,
    resume: bool = False,
) -> Iterator[Record | CorruptRecord]:
    """Yield the records that begin in the byte range [`start`, `end`). `start` must be a record boundary.

    Records are parsed in stages: WARC headers, then HTTP headers if `warc_filter` passes, then the payload
    if `http_filter` also passes. Malformed or truncated data raises `ValueError`. With `resume`, it is
    yielded as a `CorruptRecord` instead and reading continues; an empty file is reported the same way.
    In that mode, records embedded in a corrupt record are indistinguishable from real ones.
    """
    stream = _GzipStream(file) if _is_compressed(file, resume) else _PlainStream(file)
    file.seek(offset := start)
    needs_resync = False
    is_first = not start
    trusted_bytes = TRUSTED_BYTES
    unparsed = b""
    while True:
        record_start = rewind = None
        pushback, unparsed = unparsed, b""
        try:
            if not (length := _find_version_line(stream, end, needs_resync, pushback)):
                break
            (record_start, is_seek_point), rewind = (
                stream.position(length),
                stream.bookmark(),
            )
            record = Record(
                offset := record_start if is_seek_point else offset,
                _read_headers(stream),
            )
            size, is_selected = int(record.headers["content-length"]), warc_filter(
                record
            )
            if (
                is_selected
                and size
                and record.headers.get("content-type", "")
                .lower()
                .startswith("application/http")
            ):
                head = _read_http_headers(stream, size)
                record, size = record._replace(
                    http_headers=head.decode("latin-1").rstrip("\r\n")
                ), size - len(head)
            is_selected = is_selected and http_filter(record)
            record = record._replace(
                payload=_finish_record(
                    stream, size, is_selected and with_payloads, trusted_bytes
                )
            )
        except _InvalidRecordError as error:
            error_offset, unparsed = error.args
            corrupt = CorruptRecord(
                error_offset,
                (
                    "the file doesn't begin as an archive"
                    if is_first
                    else "no record here"
                ),
            )
        except _UnrecoverableHeadersError as error:
            corrupt, rewind = CorruptRecord(record_start, str(error)), None
        except ValueError as error:
            corrupt = CorruptRecord(record_start, str(error))
        except zlib.error as error:
            corrupt = CorruptRecord(
                stream.position()[0] if record_start is None else record_start,
                f"bad gzip member ({error})",
            )
            if corrupt.offset >= end:
                break
            stream.leave_member(end)
        else:
            needs_resync = is_first = False
            if is_selected:
                yield record
            continue
        if not resume:
            raise ValueError(
                f"Malformed WARC data at byte {corrupt.offset}: {corrupt.reason}"
            )
        if rewind:
            rewind()
        if record_start is not None or not needs_resync:
            yield corrupt
        needs_resync = True
        is_first = False
        trusted_bytes = TRUSTED_BYTES_AFTER_ERROR
    if resume and is_first:
        yield CorruptRecord(0, "the file is empty")


def find_candidate_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    """Find candidate record offsets in [`start`, `end`). Payload bytes can produce false positives."""
    return _find_marker_offsets(
        _GZIP_START[:3] if _is_compressed(file) else _VERSION, file, start, end
    )
