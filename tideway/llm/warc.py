"""A WARC writer for web pages, and a reader that recovers records from corrupt archives.

I/O uses Spark's built-in reader and writer, so any file system that Spark supports will work, and a
failed task leaves no partial archive behind. Spark loads each file fully into memory, so large
archives are instead streamed directly by the task.
"""

import base64
import re
import uuid
import warnings
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.batches import map_rows
from tideway.llm.columns import null_to_empty
from tideway.llm.warc_format import Gap, Record, build_record, salvage, sha1_base32
from tideway.patterns.lookup import Lookup
from tideway.patterns.skew import salted_join
from tideway.patterns.staging import run_concurrently
from tideway.sources.files import escape_glob, rename, touch
from tideway.sources.output import Output, stage

NO_URL = "about:invalid"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]{1,18})\b", re.IGNORECASE)
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_ROW_BYTES = 1 << 18
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_ENTRY_SCHEMA = """archive string, start long, end long, damage string, record_type string, page_id long, url string,
    refers_to long, payload_bytes long, payload_digest string, fields map<string, string>, payload binary"""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 16 << 20,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> None:
    """Write one record per ``page_id, url, html`` row to ``*.warc.gz`` files in a new ``folder``.

    Each record is a gzip member, and the target file size is ``archive_bytes``. Identical payloads of
    at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` (nulls last) is written as a
    ``response`` and the rest as ``revisit`` records that reference it. Rows with the same id and payload
    produce duplicate records. Null html is treated as empty, a null or empty url becomes ``NO_URL``, and
    spaces and control characters in urls are percent-encoded. Other columns are ignored, and empty input
    produces no records. The ``_SUCCESS`` marker is written after all archives have been renamed.
    """
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    by_digest = payloads.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicate_digests = stage(
        by_digest.agg(
            F.min("page_id").alias("first_id"), F.count("*").alias("n_rows")
        ).filter("n_rows > 1")
    )
    with_first_id = salted_join(
        payloads, duplicate_digests, ["digest"], "left", spread_by=["page_id"]
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    compress_pages = partial(
        _compress_pages, date, compression_level, min(archive_bytes, _ROW_BYTES)
    )
    compressed = map_rows(
        with_first_id.select("page_id", "url", "payload", "digest", "first_id"),
        compress_pages,
        "members binary",
    )
    writer = compressed.select(F.col("members").cast("string")).write.option(
        _SUCCESS_MARKER_KEY, False
    )
    writer.option("maxRecordsPerFile", max(archive_bytes // _ROW_BYTES, 1)).text(
        folder, "none", lineSep="\0"
    )
    _rename_archives(pages.sparkSession, folder)
    touch(pages.sparkSession, f"{folder}/_SUCCESS")


def read_archives(
    spark: SparkSession, path: str, whole_bytes: int = 64 << 20
) -> DataFrame:
    """Read plain or gzipped archives at ``path``, returning one row per valid record or gap (corrupt byte range).

    Every row has its ``archive`` and its byte range from ``start`` to ``end``. For a gap, ``damage`` names
    the failed check and ``payload`` holds the quarantined bytes. A record has a null ``damage``, along
    with its ``record_type``, ``url``, all header ``fields`` and ``payload``. ``payload_bytes`` and
    ``payload_digest`` (base32 SHA-1) describe the full payload, even for revisits, which do not store it.
    ``page_id`` and ``refers_to`` are null for archives written by other tools. Empty files produce
    no rows.

    Files larger than ``whole_bytes`` are streamed, which produces the same rows with no size limit.
    Streaming requires a file system that pyarrow can open. Otherwise a warning is issued and large files
    are loaded fully into memory like small ones, subject to Spark's 2 GB limit.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(escape_glob(path))
    )
    sources = files.select("path", "content")
    is_large = F.col("length") > whole_bytes
    large_files = files.filter(is_large).select("path", F.lit(None).cast("binary"))
    if (first_file := large_files.first()) and _can_stream(first_file.path):
        sources = files.filter(~is_large).select("path", "content").union(large_files)
    return map_rows(sources, _parse_archives, _ENTRY_SCHEMA)


def salvage_archives(
    spark: SparkSession, path: str, output: Output
) -> tuple[DataFrame, DataFrame]:
    """Load archives into the ``entries`` table of ``output`` in one pass, and return its valid records and gaps."""
    entries = read_archives(spark, path).withColumn(
        "quarantined", F.col("damage").isNotNull().cast("int")
    )
    entries = output.write("entries", entries, "quarantined")
    gaps = entries.filter("quarantined = 1").select(
        "archive", "start", "end", "damage", "payload"
    )
    return entries.filter("quarantined = 0").drop("damage", "quarantined"), gaps


def resolve_revisits(entries: DataFrame) -> DataFrame:
    """Populate the ``payload`` of each revisit in ``entries`` from a response with the same digest.

    The response can come from any archive. If none matches, for example because it was corrupted, the
    payload is null. All rows and other columns are preserved. ``entries`` is scanned multiple times, so
    it should be a materialized table, such as the records returned by :func:`salvage_archives`.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    location_cols = ["archive", "start"]
    revisits = entries.filter(is_revisit).select(
        "payload_digest", *location_cols, F.struct("*").alias("entry")
    )
    digest_lookup = Lookup(
        revisits.groupBy("payload_digest").agg(F.count("*").alias("n_rows")),
        "payload_digest",
    )
    responses = entries.filter("record_type = 'response'").select(
        "payload_digest", *location_cols, "payload"
    )
    payloads = (
        digest_lookup.restrict(responses, spread_by=location_cols)
        .groupBy("payload_digest")
        .agg(F.min("payload").alias("payload"))
    )
    joined = salted_join(
        revisits,
        payloads,
        digest_lookup.on,
        "left",
        spread_by=location_cols,
        sizes=digest_lookup.table,
        never_broadcast=True,
    )
    resolved = joined.select(
        F.col("entry").withField("payload", F.col("payload")).alias("entry")
    )
    return entries.filter(~is_revisit).union(resolved.select("entry.*"))


def _compress_pages(
    date: str, level: int, row_bytes: int, pages: Iterator[tuple]
) -> Iterator[tuple[bytes]]:
    members = bytearray()
    for page in pages:
        members += zlib.compress(_build_page_record(date, *page), level, wbits=31)
        if len(members) >= row_bytes:
            yield (_strip_trailing_zero(members),)
            members.clear()
    if members:
        yield (_strip_trailing_zero(members),)


def _strip_trailing_zero(members: bytearray) -> bytes:
    """Drop the last gzip member's trailing zero byte, which Spark's text writer restores as the line separator.

    This is the most significant byte of the member's uncompressed size, so it is zero below 16 MiB.
    If it is nonzero, an empty member is appended first to provide the zero byte.
    """
    return bytes(
        (members + zlib.compress(b"", wbits=31) if members[-1] else members)[:-1]
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    first_id: int | None,
) -> bytes:
    def build_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_page_id}:{digest.hex()}').urn}>"

    is_revisit = first_id is not None and first_id != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(
            lambda match: quote(match[0]), url or NO_URL
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"], fields["Refers-To-Page-ID"] = (
            build_record_id(first_id),
            first_id,
        )
    return build_record(
        fields, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    )


def _rename_archives(spark: SparkSession, folder: str) -> None:
    """Rename Spark's ``.txt`` part files to ``.warc.gz``.

    Runs on the executors, falling back to the driver if pyarrow cannot access the file system.
    """
    part_files = stage(
        spark.read.format("binaryFile").load(escape_glob(folder)).select("path")
    )
    if not (first_file := part_files.first()):
        return
    try:
        _open(first_file.path).close()
    except (OSError, pa.ArrowException):
        run_concurrently(
            spark,
            (
                partial(rename, spark, path, _to_archive_path(path))
                for (path,) in part_files.toLocalIterator()
            ),
        )
    else:
        map_rows(part_files, _rename_files, "path string").count()


def _rename_files(paths: Iterator[tuple[str]]) -> Iterator[tuple[str]]:
    """Rename files idempotently, since a retried task may find some of them already renamed."""
    for (path,) in paths:
        fs, fs_path = _resolve_path(path)
        source_info, target_info = fs.get_file_info(
            [fs_path, _to_archive_path(fs_path)]
        )
        if source_info.is_file or not target_info.is_file:
            fs.move(fs_path, _to_archive_path(fs_path))
        yield (_to_archive_path(path),)


def _to_archive_path(path: str) -> str:
    return path.removesuffix(".txt") + ".warc.gz"


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark file path, which is not percent-encoded, to a pyarrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))


def _open(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_path(path)
    return fs.open_input_file(fs_path)


def _can_stream(path: str) -> bool:
    try:
        _open(path).close()
    except (OSError, pa.ArrowException) as error:
        warnings.warn(
            f"Large archives are read in one piece, as pyarrow cannot open {path}: {error}",
            stacklevel=3,
        )
        return False
    return True


def _read_entries(path: str, content: bytes | None) -> Iterator[Record | Gap]:
    if content is not None:
        yield from salvage(content)
    else:
        with _open(path) as file:
            yield from salvage(file)


def _parse_archives(files: Iterator[tuple[str, bytes | None]]) -> Iterator[tuple]:
    for path, content in files:
        for entry in _read_entries(path, content):
            location = (path, entry.start, entry.end)
            if isinstance(entry, Gap):
                yield *location, entry.reason, *[None] * 7, entry.content
                continue
            fields = entry.fields
            size = len(entry.payload)
            digest = sha1_base32(entry.payload)
            if fields["warc-type"] == "revisit":
                size = (
                    int(length_match[1])
                    if (length_match := _HTTP_LENGTH.search(entry.http_head))
                    else None
                )
                digest = (
                    fields.get("warc-payload-digest", "").partition("sha1:")[2] or None
                )
            page_id, refers_to = (
                _try_parse_long(fields.get(name))
                for name in ("page-id", "refers-to-page-id")
            )
            metadata = (
                fields["warc-type"],
                page_id,
                fields.get("warc-target-uri"),
                refers_to,
            )
            yield *location, None, *metadata, size, digest, fields, entry.payload


def _try_parse_long(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch("-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )
