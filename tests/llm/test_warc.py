"""Tests for writing WARC archives and recovering corrupt ones. All pages and corruption are synthetic."""

import gzip
import io
import random
import tracemalloc

import pytest

from tests.llm.corpus import prose, collect_sorted_tuples, with_conflicting_columns
from tideway.llm import warc
from tideway.llm.warc import (
    NO_URL,
    read_archives,
    resolve_revisits,
    salvage_archives,
    write_archives,
)
from tideway.llm.warc_format import Gap, Record, build_record, salvage, sha1_base32
from tideway.sources.files import touch

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id: int) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return build_record(fields, f"{record_id} {prose(record_id, 20)}".encode())


def summarize_archive(archive: bytes) -> list:
    return [
        entry.reason if isinstance(entry, Gap) else int(entry.payload.split()[0])
        for entry in salvage(archive)
    ]


def test_edge_case_pages_round_trip(spark, tmp_path):
    nested_record = make_warc_record(1).decode()
    large_html = "é" * 9_000_000
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: forged", nested_record),
        (2, None, None),
        (3, "", ""),
        (4, "u", large_html),
    ]
    rows += [
        (6, "u", "same"),
        (5, "u", "same"),
        (5, "u", "same"),
        (None, "u", "same"),
        (None, "u", "own"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "digest", "payload"
    )
    write_archives(pages, f"{tmp_path}/w", min_revisit_bytes=1)
    entries = read_archives(spark, f"{tmp_path}/w")
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "url",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert collect_sorted_tuples(entries, *columns) == [
        (
            page_id,
            "revisit" if refers_to else "response",
            refers_to,
            url,
            len(payload),
            sha1_base32(payload),
            b"" if refers_to else payload,
        )
        for page_id, refers_to, url, payload in [
            (
                1,
                None,
                "http://a.example/x%20y%0D%0AWARC-Type:%20forged",
                nested_record.encode(),
            ),
            (2, None, NO_URL, b""),
            (3, None, NO_URL, b""),
            (4, None, "u", large_html.encode()),
            *[(5, None, "u", b"same")] * 2,
            (6, 5, "u", b"same"),
            (None, None, "u", b"own"),
            (None, 5, "u", b"same"),
        ]
    ]
    record_ids = dict(
        collect_sorted_tuples(
            entries.selectExpr(
                "page_id",
                "coalesce(fields['warc-refers-to'], fields['warc-record-id'])",
            )
        )
    )
    assert record_ids[6] == record_ids[5] != record_ids[4]


def test_archives_are_standard_gzip_with_bounded_size(spark, tmp_path):
    pages = spark.createDataFrame(
        [(page_id, "u", prose(page_id)) for page_id in range(200)], PAGES_SCHEMA
    ).coalesce(1)
    write_archives(pages, f"{tmp_path}/w", archive_bytes=10_000)
    archives = [path.read_bytes() for path in tmp_path.glob("w/*.warc.gz")]
    assert len(archives) > 5 and max(map(len, archives)) < 11_000
    assert (
        sum(
            gzip.decompress(content).count(b"WARC/1.1\r\nWARC-Type: response\r\n")
            for content in archives
        )
        == 200
    )


@pytest.mark.parametrize("name", ["run[1]", "a{b}"])
def test_tasks_rename_archives_before_success_marker_in_paths_with_glob_characters(
    spark, tmp_path, monkeypatch, name
):
    def assert_then_touch(session, path: str) -> None:
        assert not [
            *(tmp_path / name).glob("_SUCCESS"),
            *(tmp_path / name).glob("*.txt"),
        ]
        touch(session, path)

    monkeypatch.setattr(warc, "touch", assert_then_touch)
    monkeypatch.delattr(warc, "rename")
    write_archives(
        spark.createDataFrame([(1, "u", "a"), (2, "u", "b")], PAGES_SCHEMA).coalesce(1),
        f"{tmp_path}/{name}",
    )
    assert collect_sorted_tuples(
        read_archives(spark, f"{tmp_path}/{name}"), "payload"
    ) == [(b"a",), (b"b",)]
    assert (tmp_path / name / "_SUCCESS").exists()


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/w")
    assert read_archives(spark, f"{tmp_path}/w").count() == 0
    assert resolve_revisits(read_archives(spark, f"{tmp_path}/w")).count() == 0


def test_resolve_revisits_restores_payload_unless_response_is_missing(
    spark, tmp_path, output, salted_joins
):
    htmls = [None, "", "lost", "lost", "own", *["common"] * 1500]
    write_archives(
        spark.createDataFrame(
            [(n, "u", html) for n, html in enumerate(htmls)], PAGES_SCHEMA
        ),
        f"{tmp_path}/w",
    )
    records = with_conflicting_columns(
        salvage_archives(spark, f"{tmp_path}/w", output)[0].filter("page_id != 2"),
        "entry",
    )
    restored = resolve_revisits(records)
    assert restored.dtypes == records.dtypes
    expected = [
        (0, b""),
        (1, b""),
        (3, None),
        (4, b"own"),
        *((n, b"common") for n in range(5, len(htmls))),
    ]
    assert collect_sorted_tuples(restored, "page_id", "payload") == expected


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"garbage", "no_record"),
        (make_warc_record(2)[:60], "bad_header"),
        (make_warc_record(2)[:-30], "bad_length"),
        (make_warc_record(2).replace(b"Length: ", b"Length: 9"), "bad_length"),
        (make_warc_record(2).replace(b"\n2 ", b"\n7 "), "bad_digest"),
    ],
)
def test_parsing_resumes_at_next_version_line(damaged, reason):
    uncompressed = make_warc_record(1) + damaged + make_warc_record(3)
    assert (
        summarize_archive(uncompressed)
        == summarize_archive(gzip.compress(uncompressed))
        == [1, reason, 3]
    )
    assert list(salvage(uncompressed))[1] == Gap(
        len(make_warc_record(1)), len(make_warc_record(1) + damaged), reason, damaged
    )
    assert list(salvage(gzip.compress(uncompressed)))[1].content == damaged


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_random_corruption_drops_only_affected_records(pack):
    rng = random.Random(0)
    for _ in range(300):
        parts = [bytearray(pack(make_warc_record(record_id))) for record_id in range(6)]
        corrupted_ids = rng.sample(range(6), 2)
        for record_id in corrupted_ids:
            offset = rng.randrange(len(parts[record_id]))
            parts[record_id][offset : offset + rng.choice([1, 10, 1000])] = (
                rng.randbytes(rng.choice([0, 1, 50]))
            )
        archive = b"".join(parts)
        entries = list(salvage(archive))
        assert [entry.start for entry in entries] + [len(archive)] == [0] + [
            entry.end for entry in entries
        ]
        recovered = {
            archive[entry.start : entry.end]
            for entry in entries
            if isinstance(entry, Record)
        }
        assert recovered >= {
            bytes(part)
            for record_id, part in enumerate(parts)
            if record_id not in corrupted_ids
        }


def test_gaps_are_logged_with_raw_bytes(spark, tmp_path, output):
    first, second, third = (
        gzip.compress(make_warc_record(record_id)) for record_id in (1, 2, 3)
    )
    corrupted = second[:-8] + bytes(8)
    (tmp_path / "crawl.warc.gz").write_bytes(first + corrupted + third + first[:40])
    records, gaps = salvage_archives(spark, f"{tmp_path}/crawl.warc.gz", output)
    assert collect_sorted_tuples(records, "start", "page_id") == [
        (0, None),
        (len(first + corrupted), None),
    ]
    assert collect_sorted_tuples(gaps, "damage", "payload") == [
        ("corrupt_member", corrupted),
        ("truncated_member", first[:40]),
    ]


@pytest.mark.parametrize("stretch", [1, 13, 700])
@pytest.mark.parametrize(
    ("each", "whole"), [(bytes, bytes), (gzip.compress, bytes), (bytes, gzip.compress)]
)
def test_streaming_recovery_matches_in_memory_recovery(each, whole, stretch):
    def summarize_entries(entries: list) -> tuple:
        gap_bytes = b"".join(
            entry.content for entry in entries if isinstance(entry, Gap)
        )
        return [entry for entry in entries if isinstance(entry, Record)], gap_bytes

    rng = random.Random(stretch)
    for _ in range(10):
        archive = bytearray(
            b"".join(each(make_warc_record(record_id)) for record_id in range(6))
        )
        offset = rng.randrange(len(archive))
        archive[offset : offset + rng.choice([1, 300])] = rng.randbytes(
            rng.choice([0, 50])
        )
        archive = whole(archive)
        assert summarize_entries(
            list(salvage(io.BytesIO(archive), stretch))
        ) == summarize_entries(list(salvage(archive)))


@pytest.mark.parametrize("level", [0, 6])
def test_recovers_records_from_truncated_gzip_member_without_duplicates(level):
    compressed = gzip.compress(
        b"".join(make_warc_record(record_id) for record_id in range(100)), level
    )
    *record_ids, gap_reason = summarize_archive(compressed[: len(compressed) // 2])
    assert (
        gap_reason == "truncated_member"
        and record_ids == list(range(len(record_ids)))
        and len(record_ids) > 35
    )
    for offset in range(20, len(compressed), 211):
        *entries, last_id = summarize_archive(
            compressed[:offset] + gzip.compress(make_warc_record(100))
        )
        record_ids = [entry for entry in entries if isinstance(entry, int)]
        assert last_id == 100 and record_ids == list(range(len(record_ids)))


def test_records_without_digest_are_not_recovered_from_truncated_member():
    uncompressed = b"".join(
        make_warc_record(record_id) for record_id in range(100)
    ).replace(b"WARC-Block-Digest", b"X-Remark")
    assert summarize_archive(gzip.compress(uncompressed)) == list(range(100))
    assert summarize_archive(gzip.compress(uncompressed)[:-20]) == ["truncated_member"]


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_memory_is_bounded_for_large_file_member_gap_or_declared_length(pack):
    bad_length_record = make_warc_record(2).replace(b"Length: ", b"Length: 90000")
    stream = io.BytesIO(
        pack(
            make_warc_record(1)
            + bad_length_record
            + b"made-up filler " * 10_000_000
            + make_warc_record(3)
        )
    )
    tracemalloc.start()
    record_count = sum(isinstance(entry, Record) for entry in salvage(stream, 1 << 20))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert record_count == 2 and peak_bytes < 60 << 20


def test_streamed_read_matches_whole_file_read(spark, tmp_path):
    (tmp_path / "small.warc").write_bytes(make_warc_record(0))
    (tmp_path / "large 100%é#.warc.gz").write_bytes(
        b"junk".join(gzip.compress(make_warc_record(n)) for n in range(9))
    )
    columns = ("archive", "start", "end", "damage", "payload")
    streamed = read_archives(spark, str(tmp_path), whole_bytes=1000)
    expected = collect_sorted_tuples(read_archives(spark, str(tmp_path)), *columns)
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    try:
        assert (
            collect_sorted_tuples(streamed, *columns) == expected
            and len(expected) == 18
        )
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_large_file_on_spark_only_filesystem_falls_back_to_whole_file_read(
    spark, tmp_path
):
    (tmp_path / "crawl.warc").write_bytes(make_warc_record(1) + make_warc_record(2))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archives.link./crawl", tmp_path.as_uri()
    )
    with pytest.warns(UserWarning, match="in one piece"):
        entries = read_archives(spark, "viewfs://archives/crawl", whole_bytes=10)
    assert collect_sorted_tuples(entries, "start", "damage") == [
        (0, None),
        (len(make_warc_record(1)), None),
    ]
