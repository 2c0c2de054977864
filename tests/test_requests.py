import random
from datetime import datetime, timedelta
from urllib.parse import urlencode

from tests.builders import checked, make_df, request, collect_sorted_rows
from tideway import Endpoints
from tideway.operators.requests import (
    coalesce_requests,
    parse_request_dates,
    split_ranges,
)
from tideway.sources.products import build_default_product_rules
from tideway.sources.tables import read_table

VALIDATION_CASES = [
    ({}, None),
    ({"datum": "mllw"}, None),
    ({"product": "wind", "datum": "nonsense", "interval_code": "7"}, None),
    ({"product": "currents", "bin_num": 0, "interval_code": "h"}, None),
    ({"end_date": "01/01/2015 0:0"}, None),
    ({"station_id": None, "product": None}, "missing_station"),
    ({"product": "Water_Level"}, "invalid_product"),
    ({"product": None}, "invalid_product"),
    ({"datum": None, "units": "fathoms"}, "missing_datum"),
    ({"datum": "navd88"}, "invalid_datum"),
    ({"datum": ""}, "invalid_datum"),
    ({"interval_code": "6"}, "interval_forbidden"),
    ({"product": "currents", "interval_code": "10"}, "invalid_interval"),
    ({"product": "predictions", "interval_code": "H"}, "invalid_interval"),
    ({"product": "currents_predictions"}, "missing_bin"),
    ({"units": "Metric", "time_zone": "utc"}, "invalid_units"),
    ({"time_zone": "utc", "begin_date": "soon"}, "invalid_time_zone"),
    ({"end_date": None}, "invalid_date"),
    ({"end_date": "20141231 23:59"}, "reversed_range"),
]

VALID_BOUNDS = {
    "20150101": datetime(2015, 1, 1),
    "20150101 12:34": datetime(2015, 1, 1, 12, 34),
    "01/15/2015": datetime(2015, 1, 15),
    "3/5/2024 9:5": datetime(2024, 3, 5, 9, 5),
    "20240229 23:59": datetime(2024, 2, 29, 23, 59),
    "20240310 02:30": datetime(2024, 3, 10, 2, 30),
    "00010101": datetime(1, 1, 1),
    "12/31/9999 23:59": datetime(9999, 12, 31, 23, 59),
}
INVALID_BOUNDS = [
    *(
        None,
        "",
        "soon",
        "2015-01-01",
        "15/01/2015",
        "1/1/15",
        "20230229",
        "00000101",
        "1/1/0000",
        "202034",
    ),
    *(
        " 20150101",
        "20150101 ",
        "20150101\n",
        "20150101 24:00",
        "20150101 1:60",
        "20150101 1:02:03",
        "２０１５０１０１",
    ),
]


def test_validation_reports_first_failed_rule(spark):
    result_df = checked(
        spark,
        *(
            request(request_id, **overrides)
            for request_id, (overrides, _) in enumerate(VALIDATION_CASES)
        ),
    )
    expected = [
        (request_id, code, code is None)
        for request_id, (_, code) in enumerate(VALIDATION_CASES)
    ]
    assert (
        collect_sorted_rows(result_df, "request_id", "error_code", "is_valid")
        == expected
    )


def test_default_product_rules_match_stored_table(spark, data_dir):
    assert collect_sorted_rows(
        build_default_product_rules(spark)
    ) == collect_sorted_rows(read_table(spark, data_dir, "product_rules"))


def test_dates_are_parsed_strictly_without_time_zone_shift(spark):
    requests_df = make_df(
        spark,
        "data_requests",
        [request(end_date=text) for text in [*VALID_BOUNDS, *INVALID_BOUNDS]],
    )
    for row in parse_request_dates(requests_df).toArrow().to_pylist():
        expected_ts = VALID_BOUNDS.get(row["end_date"])
        assert row["end_ts"] == expected_ts
        assert row["end_text"] == (
            expected_ts and f"{expected_ts.year:04d}{expected_ts:%m%d %H:%M}"
        )
        assert row["bad_bound"] == (None if expected_ts else "end")


def test_blocks_cover_date_range_and_share_boundaries(spark):
    begin = datetime(2024, 2, 8, 2, 30)
    expected_counts = {
        ("wind", timedelta(0)): 1,
        ("wind", timedelta(days=31, hours=23, minutes=59)): 1,
        ("wind", timedelta(days=32)): 2,
        ("wind", timedelta(days=62)): 3,
        ("wind", timedelta(days=3652)): 118,
        ("hourly_height", timedelta(days=365)): 1,
        ("high_low", timedelta(days=3652)): 11,
    }
    requests = [
        request(
            request_id,
            product=product,
            begin_date=f"{begin:%Y%m%d %H:%M}",
            end_date=f"{begin + span:%Y%m%d %H:%M}",
        )
        for request_id, (product, span) in enumerate(expected_counts)
    ]
    blocks = collect_sorted_rows(
        split_ranges(checked(spark, *requests)),
        "request_id",
        "block_no",
        "block_begin",
        "block_end",
    )
    for request_id, ((product, span), n_blocks) in enumerate(expected_counts.items()):
        block_length = timedelta(days=31 if product == "wind" else 365)
        boundaries = [begin + block * block_length for block in range(n_blocks)] + [
            begin + span
        ]
        assert [row[2:] for row in blocks if row[0] == request_id] == list(
            zip(boundaries, boundaries[1:])
        )


def test_urls_include_only_parameters_supported_by_product(spark):
    special_char_id = "a b*~é/&="
    date_range = {"begin_date": "20240305 14:30", "end_date": "20240306 00:00"}
    requests = [
        request(1, **date_range, datum="mllw", bin_num=3),
        request(
            2,
            **date_range,
            station_id=special_char_id,
            product="currents",
            bin_num=0,
            interval_code="h",
            units="english",
        ),
    ]
    url = Endpoints(
        series="https://tides.example/get", application="my app"
    ).series_url()
    common_params = {"application": "my app", "format": "json"}
    expected = [
        date_range
        | {"station": "1000001", "product": "water_level"}
        | common_params
        | {"datum": "mllw"},
        date_range
        | {"station": special_char_id, "product": "currents"}
        | common_params
        | {"units": "english", "bin": 0, "interval": "h"},
    ]
    assert collect_sorted_rows(split_ranges(checked(spark, *requests)).select(url)) == [
        ("https://tides.example/get?" + urlencode(params),) for params in expected
    ]


def test_coalesce_requests_matches_sequential_interval_merge(spark):
    rng = random.Random(1)
    origin = datetime(2020, 1, 1)
    begin_dates = [origin + timedelta(days=rng.randrange(2000)) for _ in range(300)]
    periods = sorted(
        (begin, begin + timedelta(days=rng.choice([0, 1, 1, 2, 3, 3, 40])))
        for begin in begin_dates
    )
    expected = []
    for begin, end in periods:
        if expected and begin <= expected[-1][1]:
            expected[-1] = (
                expected[-1][0],
                max(expected[-1][1], end),
                expected[-1][2] + 1,
            )
        else:
            expected.append((begin, end, 1))

    equivalent_params = [
        {},
        {"datum": "mllw"},
        {"units": "metric", "time_zone": "gmt", "bin_num": 4},
    ]
    requests = [
        request(
            request_id,
            begin_date=f"{begin:%Y%m%d}",
            end_date=f"{end:%m/%d/%Y}",
            **rng.choice(equivalent_params),
        )
        for request_id, (begin, end) in enumerate(periods)
    ]
    assert (
        collect_sorted_rows(
            coalesce_requests(checked(spark, *requests)),
            "begin_ts",
            "end_ts",
            "n_requests",
        )
        == expected
    )
