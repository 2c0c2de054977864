"""Serialize WARC 1.1 records (ISO 28500) and recover them from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise, takewhile
from typing import BinaryIO, NamedTuple

from tideway.llm.byte_window import CHUNK_BYTES, ByteWindow

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC_OR_VERSION = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION.pattern)
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_FIELD = re.compile(rb"([!#-'*+\-.0-9A-Z^-z|~]+):((?:[^\r\n]++|\r\n[ \t])*+)\r\n")
_LINE_CONTINUATION = re.compile(r"\r\n[ \t]+")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_INFLATE_CHUNK_BYTES = 1 << 14
# Upper bound on how far zlib reads past the last byte it has decompressed.
_READ_AHEAD = 16
# Read sizes tried in order to find the end of a header. A header longer than the last size is invalid.
_HEADER_BYTES = (1 << 11, 1 << 16, 1 << 21, 1 << 26)


class Record(NamedTuple):
    """A valid record with lowercase field names. If gzipped, its byte range is that of its gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class Gap(NamedTuple):
    """An unreadable byte range, with the first validation error found in it."""

    start: int
    end: int
    reason: str
    content: bytes = b""


class _ReadResult(NamedTuple):
    """The entries read at one offset, their end offset, and the validation error, if any."""

    entries: Iterable[Record | Gap]
    end: int
    damage: str | None = None


class _CorruptDataError(Exception):
    """Raised when a record or gzip member fails validation."""


def sha1_base32(content: bytes) -> str:
    """Return the base32 SHA-1 digest conventionally used in WARC files, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its block's length and digest. Fields set to None are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, _BLANK_LINE])


def salvage(
    archive: bytes | BinaryIO, chunk_size: int = CHUNK_BYTES
) -> Iterator[Record | Gap]:
    """Yield the valid records of a plain or gzipped archive and the gaps between them, covering every byte.

    After a validation error, reading resumes at the next valid gzip member or version line.
    Corruption inside a member that decompresses is reported with the member's byte range and the
    affected decompressed bytes. If a member is truncated or fails its checksum, the records before
    the last are recovered when their own digests verify. They share the byte range of the member's
    leading part, and the remainder is a gap.

    Memory use is bounded by the current record plus a few times ``chunk_size`` bytes, regardless of
    file or member size. Gaps longer than ``chunk_size`` bytes are therefore split into several entries.
    """
    return _salvage_entries(ByteWindow.of(archive, chunk_size), _GZIP_MAGIC_OR_VERSION)


def _salvage_entries(
    archive: ByteWindow, start_pattern: re.Pattern
) -> Iterator[Record | Gap]:
    position = gap_start = 0
    reason = None
    while position < archive.size:
        if (
            start_pattern is _GZIP_MAGIC_OR_VERSION
            and archive.read(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC
        ):
            entries, end, error = _read_member(archive, position)
        else:
            entries, end, error = _read_record(archive, position)
        for entry in entries:
            yield from _iter_gaps(archive, gap_start, position, reason)
            gap_start, reason = end, None
            yield entry
        if error:
            position = archive.find(
                start_pattern, max(position + 1, end), _VERSION_BYTES
            )
            reason = reason or error
        else:
            yield from _iter_gaps(archive, gap_start, position, reason)
            position, gap_start, reason = end, end, None
    yield from _iter_gaps(archive, gap_start, position, reason)


def _iter_gaps(archive: ByteWindow, start: int, end: int, reason: str) -> Iterator[Gap]:
    for offset in range(start, end, archive.stretch):
        content = archive.read(offset, min(archive.stretch, end - offset))
        yield Gap(offset, offset + len(content), reason, content)


def _read_record(archive: ByteWindow, start: int) -> _ReadResult:
    try:
        record = _parse_record(archive, start)
    except _CorruptDataError as exc:
        return _ReadResult((), start, str(exc))
    return _ReadResult((record,), record.end)


def _read_member(archive: ByteWindow, start: int) -> _ReadResult:
    """Validate a whole gzip member, then read its entries. Content too large to buffer is decompressed again."""
    chunks, size, end, error = [], 0, start, None
    try:
        for chunk, end in _inflate(archive, start):
            size += len(chunk)
            if size <= archive.stretch:
                chunks.append(chunk)
    except _CorruptDataError as exc:
        end, error = start, str(exc)
    if size <= archive.stretch:
        content = ByteWindow.of(b"".join(chunks), archive.stretch)
    else:
        content = ByteWindow(
            size, partial(_inflate_from, archive, start), archive.stretch
        )
    entries = _salvage_entries(content, _VERSION)
    if error:
        verified_end = max(
            (
                entry.end
                for entry, _ in pairwise(entries)
                if _has_verified_digest(entry)
            ),
            default=0,
        )
        entries, end = _recover_partial_member(
            content, verified_end, error
        ), _find_compressed_offset(archive, start, verified_end)
    return _ReadResult(
        (entry._replace(start=start, end=end) for entry in entries), end, error
    )


def _recover_partial_member(
    content: ByteWindow, end: int, error: str
) -> Iterator[Record | Gap]:
    """Yield a corrupt member's entries up to ``end``. Records without a verified digest are quarantined as gaps."""
    for entry in takewhile(
        lambda entry: entry.end <= end, _salvage_entries(content, _VERSION)
    ):
        if isinstance(entry, Gap) or _has_verified_digest(entry):
            yield entry
        else:
            yield from _iter_gaps(content, entry.start, entry.end, error)


def _find_compressed_offset(
    archive: ByteWindow, member: int, decompressed_bytes: int
) -> int:
    """Return an archive offset just before the point where a member has produced ``decompressed_bytes``.

    Resuming the search there avoids finding a recovered record again in a stored (uncompressed) gzip block.
    """
    decompressor = zlib.decompressobj(wbits=31)
    position = member
    while decompressed_bytes:
        compressed = archive.read(position, _INFLATE_CHUNK_BYTES)
        decompressed_bytes -= len(
            decompressor.decompress(compressed, decompressed_bytes)
        )
        position += len(compressed) - len(decompressor.unconsumed_tail)
    return max(member, position - _READ_AHEAD)


def _inflate(archive: ByteWindow, position: int) -> Iterator[tuple[bytes, int]]:
    """Yield a gzip member's decompressed chunks with the offset reached, validating its checksum and length."""
    decompressor = zlib.decompressobj(wbits=31)
    while not decompressor.eof:
        compressed = archive.read(position, _INFLATE_CHUNK_BYTES)
        if not compressed:
            raise _CorruptDataError("truncated_member")
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error:
            raise _CorruptDataError("corrupt_member") from None
        position += len(compressed) - len(decompressor.unused_data)
        yield chunk, position


def _inflate_from(archive: ByteWindow, member: int, skip: int) -> Iterator[bytes]:
    for chunk, _ in _inflate(archive, member):
        if len(chunk) > skip:
            yield chunk[skip:]
        skip = max(skip - len(chunk), 0)


def _parse_record(data: ByteWindow, start: int) -> Record:
    fields, header_length = _parse_header(data, start)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptDataError("bad_length")
    length = header_length + int(fields["content-length"])
    # A corrupt length can be gigabytes, so check a large record's terminator before reading it.
    if (
        length > data.stretch
        and data.read(start + length, len(_BLANK_LINE)) != _BLANK_LINE
    ):
        raise _CorruptDataError("bad_length")
    raw_record = data.read(start, length + len(_BLANK_LINE))
    if not raw_record.startswith(_BLANK_LINE, length):
        raise _CorruptDataError("bad_length")

    block = raw_record[header_length:length]
    http_head, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], block)
    elif fields["warc-type"] != "revisit":
        _check_digest(fields.get("warc-payload-digest", ""), payload)
    return Record(start, start + len(raw_record), fields, http_head, payload)


def _parse_header(data: ByteWindow, start: int) -> tuple[dict[str, str], int]:
    """Return the header fields of the record at ``start`` and the header length in bytes."""
    for read_size in _HEADER_BYTES:
        header = data.read(start, read_size)
        if not _VERSION.match(header):
            raise _CorruptDataError("no_record")
        if _BLANK_LINE in header or b"\nWARC/" in header:
            break
    fields, position = {}, _VERSION_BYTES
    while field_match := _FIELD.match(header, position):
        name = field_match[1].decode().lower()
        # A truncated header runs into the next record, which shows up as duplicate required fields.
        if name in fields and name in _REQUIRED_FIELDS:
            raise _CorruptDataError("bad_header")
        fields[name] = _LINE_CONTINUATION.sub(
            " ", field_match[2].decode(errors="replace")
        ).strip(" \t")
        position = field_match.end()
    if not header.startswith(b"\r\n", position) or any(
        name not in fields for name in _REQUIRED_FIELDS
    ):
        raise _CorruptDataError("bad_header")
    return fields, position + 2


def _has_verified_digest(entry: Record | Gap) -> bool:
    """Return whether the entry is a record whose block digest was verified during parsing."""
    digest_field = (
        entry.fields.get("warc-block-digest", "") if isinstance(entry, Record) else ""
    )
    return digest_field.lower().partition(":")[0] in _DIGEST_ALGORITHMS


def _check_digest(digest_field: str, content: bytes) -> None:
    """Validate content against a base32 or hex digest. Digests with an unknown algorithm are skipped."""
    algorithm, _, expected = digest_field.lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise _CorruptDataError("bad_digest")
