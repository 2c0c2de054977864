import json
import random
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    JSON_SUFFIXES,
    at,
    attempt,
    checked,
    write_input_tables,
    make_df,
    metadata,
    reading,
    request,
    collect_sorted_rows,
)
from tests.compare import count_shuffled_rows
from tideway import InvalidRequestError, ReplayTransport, ServiceError
from tideway.operators.answers import classify_answers, fetch_classified_responses
from tideway.operators.field_types import coerce_by_product, coerce_numeric
from tideway.operators.records import extract_records, union_blocks
from tideway.plans import downloads
from tideway.sources.transport import deciding_answers
from tideway.stores.downloads import ResumableDownload, SeriesArchive

JANUARY = "2015-01-15 00:00"
BORDER = "2015-02-01 00:00"
MARCH = "2015-03-15 00:00"

# Synthetic response bodies, most of them deliberately malformed.
OUTCOME_BY_BODY = {
    '{"data": []}': "ok",
    ' {\n"d\\u0061ta" : [ {"t": null} ] }\n': "ok",
    '{"error": {"message": " no such station "}}': "api_error",
    '{"data": [], "error": null}': "api_error",
    '{"data": [{"t": "x"}]': "malformed",
    '{"error": {"message": "cut': "malformed",
    '{"data": []} trailing': "malformed",
    **{'{"data": []}' + suffix: "malformed" for suffix in JSON_SUFFIXES},
    "{'data': []}": "malformed",
    '{"data": [], "x": NaN}': "malformed",
    '[{"data": []}]': "malformed",
    '{"Data": []}': "malformed",
    '{"data": "[]"}': "malformed",
    '{"data": {}}': "malformed",
    '{"predictions": []}': "malformed",
    "<html>busy</html>": "malformed",
    "null": "malformed",
    "": "malformed",
    None: "malformed",
}


def time(text: str) -> datetime:
    return datetime.fromisoformat(text)


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_only_valid_json_object_with_records_array_is_ok(spark):
    responses_df = make_df(
        spark, "series_responses", [attempt(0, body=body) for body in OUTCOME_BY_BODY]
    )
    classified_df = classify_answers(
        responses_df.withColumn("product", F.lit("water_level"))
    )
    assert (
        dict(collect_sorted_rows(classified_df, "body", "outcome")) == OUTCOME_BY_BODY
    )


def test_retry_policy_selects_final_attempt(spark):
    expected_by_statuses = {
        (429, 500, 502, 200): (4, 200, 3),
        (None, 504, 200): (3, 200, 1),
        (503, 503, 503, 503, 200): (4, 503, 3),
        (404, 200): (1, 404, 0),
        (200, 200): (1, 200, 0),
    }
    responses = [
        attempt(block_no, attempt=attempt_no, status=status)
        for block_no, statuses in enumerate(expected_by_statuses)
        for attempt_no, status in enumerate(statuses, start=1)
    ]
    responses += [
        attempt(9, attempt=1, status=429, retry_after=45),
        attempt(9, attempt=3, retry_after=7),
    ]
    final_attempts_df = deciding_answers(
        make_df(spark, "series_responses", responses * 2)
    )
    expected = [
        (block_no, *result)
        for block_no, result in enumerate(expected_by_statuses.values())
    ] + [(9, 3, 200, 45)]
    assert (
        collect_sorted_rows(
            final_attempts_df, "block_no", "attempt", "status", "wait_seconds"
        )
        == expected
    )


def test_failed_block_does_not_affect_other_blocks(spark, tmp_path, output):
    responses = [
        attempt(
            0,
            {"t": JANUARY, "v": " .5", "s": "1"},
            {"t": BORDER, "v": ""},
            {"t": "2015-02-30 00:00", "s": "1d"},
        ),
        attempt(1, {"t": BORDER, "v": "9.9"}, {"t": MARCH, "v": "1e1", "q": "v"}),
        attempt(2, status=503, reason="Busy"),
        attempt(3, {"t": "2015-05-01 00:00", "v": "1"}),
        attempt(0, {"t": JANUARY, "v": "1"}, request_id=2),
    ]
    input_dir = write_input_tables(
        spark,
        tmp_path,
        data_requests=[request(1), request(2, datum=None)],
        series_responses=responses,
    )
    series_df = downloads.get_data(spark, input_dir, output.folder)

    def read_output_rows(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(spark.read.parquet(output.path(name)), *columns)

    assert collect_sorted_rows(
        series_df, "t", "field_name", "num_value", "text_value"
    ) == [
        (time(JANUARY), "s", None, "1"),
        (time(JANUARY), "v", 0.5, None),
        (time(BORDER), "v", None, None),
        (time(MARCH), "q", None, "v"),
        (time(MARCH), "v", 10.0, None),
    ]
    assert read_output_rows("missing_blocks", "block_begin", "block_end", "error") == [
        ("2015-03-04T00:00:00", "2015-04-01T00:00:00", "HTTP status 503 Busy")
    ]
    assert read_output_rows("request_status", "request_id", "status", "n_records") == [
        (1, "partial", 5),
        (2, "invalid", 0),
    ]
    assert read_output_rows("rejected_requests", "request_id", "error_code") == [
        (2, "missing_datum")
    ]
    assert read_output_rows("untimed_records", "t_text") == [("2015-02-30 00:00",)]


@pytest.mark.parametrize(
    ("changes", "log", "expectation"),
    [
        (
            {"datum": "nope"},
            [],
            pytest.raises(InvalidRequestError, match="invalid_datum"),
        ),
        (
            {},
            [attempt(0, status=404)],
            pytest.raises(ServiceError, match="1 failed.*404"),
        ),
        (
            {},
            [attempt(0), attempt(1), attempt(2)],
            pytest.raises(ServiceError, match="1 empty"),
        ),
        (
            {},
            [attempt(0, {"t": JANUARY, "v": "1"})],
            pytest.warns(RuntimeWarning, match="1 partial"),
        ),
    ],
)
def test_strict_mode_raises_or_warns(spark, tmp_path, changes, log, expectation):
    input_dir = write_input_tables(
        spark, tmp_path, data_requests=[request(**changes)], series_responses=log
    )
    with expectation:
        downloads.get_data(spark, input_dir, strict=True)


def test_strict_mode_persists_partial_results_and_existing_output_fails_before_fetch(
    spark, tmp_path, output
):
    responses = [attempt(0, {"t": JANUARY, "v": "1"})]
    input_dir = write_input_tables(
        spark,
        tmp_path,
        data_requests=[request(1), request(2)],
        series_responses=responses,
    )
    with pytest.raises(ServiceError, match="1 failed, 1 partial"):
        downloads.get_data(spark, input_dir, output.folder, strict=True)
    assert collect_sorted_rows(
        spark.read.parquet(output.path("series")), "request_id", "num_value"
    ) == [(1, 1.0)]
    with pytest.raises(FileExistsError):
        downloads.get_data(
            spark, input_dir, output.folder, ReplayTransport(spark, "no such folder")
        )


def test_infers_narrowest_type_that_fits_all_column_values(spark):
    rows = [
        {
            "pos": 0,
            "fields": {"b": "1", "v": "1", "V": "2", "f": "0", "pos": "", "a.b": "x"},
        },
        {"pos": 1, "fields": {"b": " -2 ", "v": "2.5", "f": "0,0", "pos": None}},
    ]
    typed_df = coerce_numeric(
        make_df(spark, "pos int, fields map<string,string>", rows)
    )
    assert typed_df.dtypes == [
        *(("pos", "int"), ("V", "bigint"), ("a.b", "string"), ("b", "bigint")),
        *(("f", "string"), ("pos_", "double"), ("v_", "double")),
    ]
    assert collect_sorted_rows(typed_df) == [
        (0, 2, "x", 1, "0", None, 1.0),
        (1, None, None, -2, "0,0", None, 2.5),
    ]


def test_non_numeric_wind_value_keeps_water_levels_numeric(spark, tmp_path):
    wind_response = attempt(
        0, {"t": JANUARY, "v": "calm", "dr": "N"}, {"t": BORDER, "v": "3"}, request_id=2
    )
    responses = [attempt(0, {"t": JANUARY, "v": "1.50"}), wind_response]
    input_dir = write_input_tables(
        spark,
        tmp_path,
        data_requests=[request(1), request(2, product="wind")],
        series_responses=responses,
    )
    assert collect_sorted_rows(
        downloads.coerce_numeric(spark, input_dir), "product", "v", "v_text", "dr"
    ) == [
        ("water_level", 1.5, None, None),
        ("wind", None, "calm", "N"),
        ("wind", 3.0, "3", None),
    ]


def test_high_cardinality_keys_are_all_profiled_and_preserved(spark, tmp_path, output):
    extra_fields = {f"k{i}": "1" for i in range(10_001)}
    responses = [
        attempt(0, extra_fields, {"v": "1.5"}, {"v": "2"}),
        attempt(0, {"s": "3", "dr": "N"}, request_id=2),
    ]
    input_dir = write_input_tables(
        spark,
        tmp_path,
        data_requests=[request(1), request(2, product="wind")],
        series_responses=responses,
    )
    field_types_df = downloads.infer_field_types(
        spark, input_dir, output.folder, {"wind": {"s": "double"}}, max_columns=50
    )
    assert field_types_df.count() == 10_004

    levels_df, wind_df = (
        spark.read.parquet(output.path(f"typed/{product}"))
        for product in ("water_level", "wind")
    )
    row = levels_df.filter("pos = 0").first().asDict()
    promoted_fields = {name: row[name] for name in extra_fields if name in row}
    assert promoted_fields | row["other_fields"].toPython() == dict.fromkeys(
        extra_fields, 1
    )
    assert collect_sorted_rows(levels_df, "v") == [(None,), (1.5,), (2.0,)]
    assert collect_sorted_rows(wind_df.selectExpr("s", "to_json(other_fields)")) == [
        (3.0, '{"dr":"N"}')
    ]


@pytest.mark.parametrize(("max_columns", "n_columns"), [(None, 600), (10, 10)])
def test_coerces_all_600_numeric_fields(spark, max_columns, n_columns):
    expected = {f"k{i}": i + (i % 2 and 0.5) for i in range(600)}
    records_df = make_df(
        spark,
        "fields map<string,string>",
        [{"fields": {name: str(value) for name, value in expected.items()}}],
    )
    row = coerce_numeric(records_df, max_columns=max_columns).first().asDict()
    other_fields = row.pop("other_fields").toPython() if max_columns else {}
    assert len(row) == n_columns and json.dumps(
        row | other_fields, sort_keys=True
    ) == json.dumps(expected, sort_keys=True)


@pytest.mark.usefixtures("salted_joins")
def test_overflow_field_types_are_inferred_per_product(spark):
    rows = [
        {"product": "wind", "fields": {"v": "1", "a": "1", "b": "2", "c": "3"}},
        {"product": "wind", "fields": {"c": "", "b": "calm", "a": "1.5", "v": "2"}},
        {"product": "wind", "fields": {"v": "3"}},
        *(
            {"product": "humidity", "fields": fields}
            for fields in ({"v": "4", "b": "2"}, {"v": "5"})
        ),
    ]
    typed_df = coerce_by_product(
        make_df(spark, "product string, fields map<string,string>", rows), max_columns=1
    )
    assert collect_sorted_rows(typed_df.selectExpr("v", "to_json(other_fields)")) == [
        *[(1, '{"a":1.0,"b":"2","c":3}'), (2, '{"a":1.5,"b":"calm","c":null}')],
        *[(3, None), (4, '{"b":2}'), (5, None)],
    ]


def test_dedup_keeps_first_record_and_shuffles_only_duplicate_candidates(
    spark, tmp_path
):
    rng = random.Random(2)
    responses = []
    first_by_timestamp = {}
    for block_no in range(3):
        hours = [
            *range(block_no * 744, min(block_no * 744 + 744, 2160) + 1),
            *rng.choices(range(-99, 2300), k=12),
            744,
        ]
        hours += rng.choices(hours, k=200 * (block_no != 1))
        rng.shuffle(hours)
        timestamps = [datetime(2015, 1, 1) + timedelta(hours=hour) for hour in hours]
        responses.append(
            attempt(
                block_no,
                *({"t": f"{t:%Y-%m-%d %H:%M}"} for t in timestamps),
                {},
                {},
                {"t": "never"},
            )
        )
        for pos, t in enumerate(timestamps):
            first_by_timestamp.setdefault(t, (t, block_no, pos))
    input_dir = write_input_tables(
        spark, tmp_path, data_requests=[request()], series_responses=responses
    )
    deduplicated_df = downloads.dedup_first(spark, input_dir)
    assert collect_sorted_rows(deduplicated_df, "t", "block_no", "pos") == sorted(
        first_by_timestamp.values()
    )
    assert (
        0 < count_shuffled_rows(deduplicated_df) < 60 < 2000 < len(first_by_timestamp)
    )


def test_union_of_stored_and_fetched_rows_preserves_fields(spark, tmp_path):
    tables = {
        "readings": [reading(0, 1.0, datum="mllw", s=0.1, q="v")],
        "data_requests": [request(datum="Mllw")],
        "series_responses": [
            attempt(0, {"t": JANUARY, "v": "2", "s": "0.2", "q": "p"})
        ],
    }
    union_df = downloads.union_blocks(
        spark, write_input_tables(spark, tmp_path, **tables)
    )
    assert collect_sorted_rows(union_df, "datum", "v", "s", "q") == [
        ("MLLW", 1.0, 0.1, "v"),
        ("MLLW", 2.0, 0.2, "p"),
    ]


def test_gap_report_excludes_ranges_fetched_by_any_request(spark, tmp_path):
    requests = [
        request(1),
        request(
            2, begin_date="20150210", end_date="20150220", datum="mllw", units="metric"
        ),
        request(3, begin_date="20150401", end_date="20150410"),
        request(4, begin_date="20150201", end_date="20150205", units="english"),
        request(5, begin_date="20150601", end_date="20150601"),
        request(6, station_id="unknown", end_date="20150102"),
    ]
    responses = [attempt(0), attempt(0, request_id=2), attempt(0, request_id=4)]
    tables = {
        "data_requests": requests,
        "series_responses": responses,
        "metadata_responses": [metadata(name="Pier")],
    }
    report_df = downloads.station_gap_report(
        spark, write_input_tables(spark, tmp_path, **tables)
    )
    assert collect_sorted_rows(
        report_df, "name", "gap_begin", "gap_end", "n_requests", "first_request_id"
    ) == [
        (None, time("2015-01-01"), time("2015-01-02"), 1, 6),
        ("Pier", time(BORDER), time("2015-02-10"), 1, 1),
        ("Pier", time("2015-02-20"), time("2015-04-10"), 2, 1),
    ]


def test_union_aligns_columns_by_name_and_keeps_duplicates(spark):
    first_df = make_df(spark, "a int, b int", [{"a": 1, "b": 2}])
    second_df = make_df(spark, "c int, a int", [{"a": 3, "c": 4}])
    assert collect_sorted_rows(union_blocks(first_df, second_df, first_df)) == [
        (1, 2, None),
        (1, 2, None),
        (3, None, 4),
    ]


def test_resumed_download_fetches_only_incomplete_blocks(spark, tmp_path, output):
    responses = [
        attempt(0, {"t": BORDER, "v": "late"}, fetched_at=at(60)),
        attempt(1, {"t": BORDER}, {"t": MARCH, "v": "b"}),
    ]
    input_dir = write_input_tables(spark, tmp_path, series_responses=responses)
    valid_requests_df = checked(spark, request())
    ResumableDownload(output).load(
        valid_requests_df, ReplayTransport(spark, input_dir, until=str(at(60)))
    )

    # The second response log omits the completed block, so refetching that block would lose its data.
    resume_transport = ReplayTransport(
        spark,
        write_input_tables(spark, tmp_path / "later", series_responses=responses[:1]),
    )
    for calls_per_wave, expected_counts in ((1, (1, 2, 1, 2)), (2, (2, 1, 1, 2))):
        download = ResumableDownload(output)
        report_df = download.report(
            download.load(
                valid_requests_df,
                replace(resume_transport, calls_per_wave=calls_per_wave),
            )
        )
        assert collect_sorted_rows(
            report_df, "blocks_reused", "blocks_fetched", "blocks_missing", "n_rows"
        ) == [expected_counts]
        assert collect_sorted_rows(download.read(), "t", "fields.v") == [
            (time(BORDER), "late"),
            (time(MARCH), "b"),
        ]
        assert [
            spark.read.parquet(output.path(table)).count()
            for table in ("series", "answers")
        ] == [3, 2]


def test_archive_preserves_existing_rows_and_stores_local_times_separately(
    spark, tmp_path, output
):
    requests = [
        request(1, submitted_at=at(5)),
        request(2, datum="mllw", units="metric"),
        request(3, time_zone="lst"),
    ]
    responses = [
        attempt(0, {"t": JANUARY, "v": ""}),
        attempt(0, {"t": JANUARY, "v": "2"}, {"t": BORDER, "v": "2"}, request_id=2),
        attempt(0, {"t": "2015-01-20 00:00", "v": "3"}, request_id=3),
    ]
    transport = ReplayTransport(
        spark, write_input_tables(spark, tmp_path, series_responses=responses)
    )
    records_df = extract_records(
        fetch_classified_responses(checked(spark, *requests), transport)
    )
    archive = SeriesArchive(output)
    archive.load(records_df.filter("request_id = 1"))
    archive.load(records_df)
    files_before_reload = list_parquet_files(output.path("archive"))
    archive.load(records_df)

    assert (
        list_parquet_files(output.path("archive/product=water_level/year=2015"))
        == files_before_reload
    )
    assert collect_sorted_rows(archive.read(), "t", "request_id", "v") == [
        (time(JANUARY), 1, None),
        (time(BORDER), 2, 2.0),
    ]
    assert collect_sorted_rows(archive.local.read(), "request_id", "time_zone") == [
        (3, "lst")
    ]
