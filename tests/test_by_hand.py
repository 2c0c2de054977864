"""Test report and analysis jobs against small hand-computed cases, covering ties, nulls and boundary values."""

from datetime import date, datetime, timedelta
from math import sqrt

import pytest
from pytest import approx

from tests.builders import (
    STATION_ID,
    at,
    attempt,
    write_input_tables,
    datums,
    make_listing_response,
    metadata,
    reading,
    request,
    collect_sorted_rows,
)
from tideway.jobs import discover_jobs

DAY = date(2024, 3, 10)
NEXT_DAY = date(2024, 3, 11)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the given rows and collects the columns named in a space-separated string."""

    def run_job(job_name: str, columns: str, **tables: list[dict]) -> list[tuple]:
        rows = collect_sorted_rows(
            discover_jobs()[job_name](
                spark, write_input_tables(spark, tmp_path, **tables)
            ),
            *columns.split(),
        )
        return [
            tuple(
                approx(value, abs=1e-9) if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        ]

    return run_job


def series(values_by_minute: dict[int, float | None], **columns) -> list[dict]:
    return [reading(minute, v, **columns) for minute, v in values_by_minute.items()]


def make_hourly_readings(*values: float | None, **columns) -> list[dict]:
    return series({60 * hour: v for hour, v in enumerate(values)}, **columns)


def test_daily_mean(run):
    rows = series({0: 1, 6: None, 1439: 4, 1440: None}) + series(
        {0: 99, 6: 99}, datum="mllw"
    )
    assert run(
        "daily_mean", "obs_date n_readings n_values mean_v", readings=rows * 2
    ) == [
        (DAY, 3, 2, 2.5),
        (NEXT_DAY, 1, 0, None),
    ]


def test_monthly_mean(run):
    """One day has highs of 4 and 6 and lows of 1 and 0. The single April reading is neither a high nor a low tide."""
    rows = series({0: 2, 180: 4, 360: 1, 540: 6, 720: 0, 800: None, 900: 2, 40_000: 7})
    columns = "month_start n_values msl lowest highest mhhw mhw mlw mllw mtl dtl gt mn"
    assert run("monthly_mean", columns, readings=rows) == [
        (date(2024, 3, 1), 6, 2.5, 0, 6, 6, 5, 0.5, 0, 2.75, 3, 6, 4.5),
        (date(2024, 4, 1), 1, 7, 7, 7, *[None] * 8),
    ]


def test_subordinate_tide_tables(run):
    offsets = {
        "high_minutes": 10,
        "low_minutes": -20,
        "high_height": 0.3048,
        "low_height": 2,
    }
    responses = [
        metadata(
            "ratio",
            reference_id=STATION_ID,
            tidepredoffsets=offsets | {"mode": "ratio"},
        ),
        metadata(
            "add",
            reference_id=STATION_ID,
            tidepredoffsets=offsets | {"mode": "add", "low_minutes": None},
        ),
        metadata(
            "odd", reference_id=STATION_ID, tidepredoffsets=offsets | {"mode": "other"}
        ),
        metadata(
            "gauge",
            reference_id=STATION_ID,
            tidepredoffsets=offsets | {"mode": "add"},
            datums=None,
        ),
    ]
    rows = make_hourly_readings(2, 5, 5, 1, 3, product="predictions", units="english")
    assert run(
        "subordinate_tide_tables",
        "station_id t v ty",
        readings=rows,
        metadata_responses=responses,
    ) == [
        ("add", at(70), 6, "H"),
        ("ratio", at(70), 1.524, "H"),
        ("ratio", at(160), 2, "L"),
    ]


def test_subordinate_current_tables(run):
    offsets = {
        "reference_id": STATION_ID,
        "flood_minutes": 5,
        "ebb_minutes": 7,
        "slack_minutes": -1,
        "flood_ratio": 0.5,
    }
    responses = [
        metadata(
            "near", currbin=1, currentpredictionoffsets=offsets | {"reference_bin": 2}
        ),
        metadata("binless", currbin=1, currentpredictionoffsets=offsets),
    ]
    rows = [
        row
        for bin_num in (2, None)
        for row in make_hourly_readings(
            8, 8, -3, 0, product="currents_predictions", bin_num=bin_num
        )
    ]
    assert run(
        "subordinate_current_tables",
        "station_id t event v",
        readings=rows,
        metadata_responses=responses,
    ) == [
        ("near", at(5), "flood", 4),
        ("near", at(119), "slack", 0),
        ("near", at(179), "slack", 0),
    ]


def test_sea_level_trends(run):
    """The trend is 0.01 ft/year with strong seasonality. One null month puts a station below the minimum sample size."""
    months = [datetime(2000 + i // 12, i % 12 + 1, 1) for i in range(60)]
    means = {t: t.month + 0.01 * (t - months[0]).days / 365.25 for t in months}
    rows = [
        reading(
            0, v, t=t, product="monthly_mean", units="english", station_id=station_id
        )
        for station_id, values in (
            ("whole", means),
            ("short", means | {months[7]: None}),
        )
        for t, v in values.items()
    ]
    result = run(
        "sea_level_trends",
        "station_id n_values last_t trend_mm_per_year std_error",
        readings=rows,
    )
    assert result == [("whole", 60, months[-1], 3.048, 0)]


def test_forecast_skill(run):
    """Nine errors of 1 and three of 5 give mean 2 and variance 3. Eleven pairs are below the minimum sample size."""
    rows = make_hourly_readings(*[1] * 12, None) + make_hourly_readings(
        *[1] * 11, station_id="short"
    )
    for station_id in (STATION_ID, "short"):
        rows += make_hourly_readings(
            *[2] * 9,
            *[6] * 4,
            product="ofs_water_level",
            datum=None,
            station_id=station_id,
        )
    rows += make_hourly_readings(99, product="ofs_water_level", datum="MSL")
    columns = "station_id n_pairs mean_offset centered_rmse worst_error correlation"
    assert run("forecast_skill", columns, readings=rows) == [
        (STATION_ID, 12, 2, sqrt(3), 3, None)
    ]


def test_neighbor_agreement(run):
    """Relative to station datum, a alternates between 0 and 1, and b between 3 and 2. c has only 23 non-null levels."""
    neighbors = {
        "stations": [{"id": station_id} for station_id in ("a", "a", "b", "c")]
    }
    responses = [
        metadata(station_id, datums=datums(MLLW=mllw), nearby=neighbors)
        for station_id, mllw in zip("abc", (0, 2, 0))
    ]
    rows = make_hourly_readings(*[0, 1] * 12, station_id="a") + make_hourly_readings(
        *[1, 0] * 13, station_id="b"
    )
    rows += make_hourly_readings(None, *[1] * 23, station_id="c")
    columns = "station_a station_b n_times mean_difference sd_difference correlation"
    result = run(
        "neighbor_agreement", columns, readings=rows, metadata_responses=responses
    )
    assert result == [("a", "b", 24, -2, sqrt(24 / 23), -1)]


def test_depth_averaged_currents(run):
    bins = [
        {"num": 1, "depth": 2},
        {"num": 1, "depth": 99},
        {"num": 2, "depth": 6},
        {"num": 3, "depth": None},
    ]
    deployments = [
        {"id": "open", "deployed": "2024-01-01 00:00:00", "retrieved": ""},
        {
            "id": "short",
            "deployed": "2024-03-10 00:00:00",
            "retrieved": "2024-03-10 00:06:00",
        },
        {
            "id": "twin",
            "deployed": "2024-03-10 00:00:00",
            "retrieved": "2024-03-10 00:06:00",
        },
    ]
    currents = [
        (0, 1, 4, 90),
        (0, 2, 2, 180),
        (0, 3, 99, 0),
        (6, 1, 5, 0),
        (6, 2, 99, None),
    ]
    rows = [
        reading(minute, v, product="currents", bin_num=bin_num, d=d)
        for minute, bin_num, v, d in currents
    ]
    tables = {
        "readings": rows,
        "metadata_responses": [metadata(bins=bins, deployments=deployments)],
    }
    assert run(
        "depth_averaged_currents",
        "t n_bins east north mean_depth deployment_id",
        **tables,
    ) == [
        (at(0), 2, 2, -1, 4, "short"),
        (at(6), 1, 0, 5, 2, "open"),
    ]


def test_daily_wind(run):
    """North and east tie with two readings each, and zero-speed readings have no direction."""
    winds = [
        (0, 1, 360, None),
        (6, 1, 0, 7),
        (12, 4, 90, 5),
        (18, 4, 90, 6),
        (24, 0, 90, None),
        (30, 9, None, 99),
    ]
    rows = [
        reading(minute, v, product="wind", d=d, g=g)
        for minute, v, d, g in [*winds, (1440, 0, 10, None)]
    ]
    assert run(
        "daily_wind",
        "obs_date n_values mean_speed max_gust east north prevailing_sector",
        readings=rows,
    ) == [
        (DAY, 5, 2, 7, 1.6, 0.4, 0),
        (NEXT_DAY, 1, 0, None, 0, 0, None),
    ]


def test_flood_events(run):
    gauge_metadata = metadata(
        datums=datums(MLLW=1),
        floodlevels={"nos_minor": 2, "nos_moderate": None, "nos_major": 4},
    )
    rows = series({-60: 1, 0: 2.5, 60: 2.5, 121: 3, 127: 0.999, 133: 1, 139: None})
    columns = "begin_t end_t n_levels peak_level peak_t severity"
    assert run(
        "flood_events", columns, readings=rows, metadata_responses=[gauge_metadata]
    ) == [
        (at(-60), at(60), 3, 3.5, at(0), "minor"),
        (at(121), at(121), 1, 4, at(121), "major"),
        (at(133), at(133), 1, 2, at(133), "minor"),
    ]


def test_flood_days_rollup(run):
    gauge_fields = {"datums": datums("feet", MLLW=0), "floodlevels": {"nos_minor": 10}}
    responses = [
        metadata("a", state="VA", **gauge_fields),
        metadata("b", state="", **gauge_fields),
    ]
    responses.append(metadata("c", datums=datums(MLLW=0)))
    rows = (
        series({0: 3.048, 6: 4, 1440: 3.047}, station_id="a")
        + make_hourly_readings(1, station_id="b")
        + make_hourly_readings(9, station_id="c")
    )
    columns = "scope state station_id obs_year n_stations observed_days flood_days"
    assert run(
        "flood_days_rollup", columns, readings=rows, metadata_responses=responses
    ) == [
        ("all", None, None, 2024, 2, 3, 1),
        ("state", "VA", None, 2024, 1, 2, 1),
        ("state", "unknown", None, 2024, 1, 1, 0),
        ("station", "VA", "a", 2024, 1, 2, 1),
        ("station", "unknown", "b", 2024, 1, 1, 0),
    ]


def test_surge_events(run):
    """A below-threshold residual between two qualifying pairs does not end an event. The second event is a minute too short."""
    observed = {
        0: 1.3,
        30: 1.0,
        60: 1.6,
        120: 1.6,
        180: 1.3,
        241: 2,
        301: 2,
        361: 2,
        420: 2,
    }
    rows = series(observed) + series(
        dict.fromkeys(observed, 1), product="predictions", datum="mllw"
    )
    result = run(
        "surge_events",
        "begin_t end_t n_pairs mean_residual peak_residual peak_t",
        readings=rows,
    )
    assert result == [(at(0), at(180), 4, 0.45, 0.6, at(60))]


def test_series_gaps(run):
    """Sampling intervals of 6 and 12 minutes are equally frequent, so the smaller is used."""
    rows = series({0: 1, 6: 1, 12: 1, 18: None, 24: 1, 36: 1, 49: 1}) + series(
        {0: 1, 600: 1}, station_id="two"
    )
    assert run(
        "series_gaps", "gap_begin gap_minutes step_minutes n_missing", readings=rows
    ) == [
        (at(12), 12, 6, 1),
        (at(24), 12, 6, 1),
        (at(36), 13, 6, 2),
    ]


def test_box_daily_levels(run):
    stations = [
        {"id": station_id, "lat": lat, "lng": 5}
        for station_id, lat in (("a", 5), ("a", 5), ("b", 6), ("edge", 10))
    ]
    bbox = {"lat_coords": [10, 0], "lon_coords": [0, 10]}
    tables = {
        "catalog_responses": [make_listing_response(*stations)],
        "metadata_responses": [
            metadata(station_id, datums=datums(MLLW=0, MSL=1))
            for station_id in ("a", "b", "edge")
        ],
        "search_boxes": [
            bbox | {"box_id": 1, "last_date": DAY},
            bbox | {"box_id": 2, "first_date": NEXT_DAY},
        ],
        "readings": series({0: 1, 6: 1, 12: 7, 1440: 0}, station_id="a")
        + make_hourly_readings(5, station_id="b"),
    }
    tables["readings"] += make_hourly_readings(99, station_id="edge")
    assert run(
        "box_daily_levels",
        "box_id obs_date n_stations mean_anomaly max_anomaly",
        **tables,
    ) == [
        (1, DAY, 2, 3, 6),
        (2, NEXT_DAY, 1, -1, -1),
    ]


def test_quality_flag_report(run):
    rows = [
        reading(0, None, f="0, 1", loaded_at=at(48 * 60)),
        reading(0, 1, q="v", datum="mllw"),
        *[reading(6, 1, f="10,", loaded_at=at(48 * 60 + 7))] * 2,
        reading(6, 2, f="1", q="V"),
    ]
    columns = "n_rows n_slots n_empty n_flagged n_late n_verified n_conflicting"
    assert run("quality_flag_report", columns, readings=rows) == [(5, 2, 1, 1, 1, 1, 1)]


def test_service_health(run):
    """Exactly 95% of the twenty calls with a recorded latency took at most 19 ms."""
    statuses = [200] * 15 + [429, 500, 599, 600, None]
    responses = [
        attempt(n, status=code, elapsed_ms=n + 1, body="é" if n < 3 else None)
        for n, code in enumerate(statuses)
    ]
    metadata_response = metadata() | {"fetched_at": at(1440), "body": None}
    columns = "endpoint call_date n_calls n_ok n_throttled n_server_error n_no_answer failure_rate body_bytes p95_ms"
    assert run(
        "service_health",
        columns,
        series_responses=responses + responses[:2],
        metadata_responses=[metadata_response],
    ) == [
        ("metadata", NEXT_DAY, 1, 1, 0, 0, 0, 0, 0, None),
        ("series", DAY, 20, 15, 1, 2, 1, 0.25, 6, 19),
    ]


def test_response_field_drift(run):
    """April has a response but no records, so May is compared with March."""
    responses = [
        attempt(0, {"t": "bad", "v": "1"}, {"t": "bad"}, {"t": "bad"}, {"t": "bad"}),
        attempt(1, fetched_at=at(0) + timedelta(days=31)),
        attempt(
            2, {"t": "bad", "V": None}, {"V": ""}, fetched_at=at(0) + timedelta(days=62)
        ),
    ]
    columns = "field_name month_start previous_month change_type n_records share"
    assert run(
        "response_field_drift",
        columns,
        data_requests=[request()],
        series_responses=responses,
    ) == [
        ("V", date(2024, 5, 1), date(2024, 3, 1), "appeared", 2, 1),
        ("v", date(2024, 5, 1), date(2024, 3, 1), "vanished", 1, 0.25),
    ]


def test_tide_offset_stations(run):
    offsets = {
        "mode": "ratio",
        "high_minutes": -12,
        "low_minutes": 30,
        "high_height": 0.9,
    }
    responses = [
        metadata(
            "a", tidepredoffsets=offsets, reference_id=STATION_ID, timemeridian=-75
        ),
        metadata("b", tidepredoffsets=None),
        metadata("gauge", tidepredoffsets=offsets, datums=None),
    ]
    columns = "station_id reference_id time_meridian offset_mode high_minutes low_minutes high_height low_height"
    assert run("tide_offset_stations", columns, metadata_responses=responses) == [
        ("a", STATION_ID, -75, "ratio", -12, 30, 0.9, None),
        ("b", *[None] * 7),
    ]


def test_current_stations(run):
    responses = [
        metadata("a", bins=[{"num": 1}], project="replaced"),
        metadata(
            "a",
            bins=[{"num": 1}, {"num": 1}],
            deployments=[{"id": "x"}],
            project="Sound",
            observedst=False,
        ),
        metadata("b", bins=None, currbin=3),
        metadata("c", deployments=[{"id": "x"}]),
    ]
    result = run(
        "current_stations",
        "station_id project observe_dst n_bins n_deployments",
        metadata_responses=responses,
    )
    assert result == [("a", "Sound", False, 2, 1), ("b", None, None, 0, 0)]


def test_predicted_current_stations(run):
    offsets = {
        "reference_id": "ref",
        "reference_bin": 0,
        "ebb_minutes": -5,
        "flood_ratio": 1.25,
    }
    responses = [
        metadata(
            "a", currbin=0, depth=4.5, depthType="S", currentpredictionoffsets=offsets
        ),
        metadata("b", currbin=None, currentpredictionoffsets=[]),
        metadata("meter", currbin=1, bins=[]),
    ]
    columns = "station_id curr_bin depth depth_type reference_id reference_bin ebb_minutes flood_ratio ebb_ratio"
    assert run("predicted_current_stations", columns, metadata_responses=responses) == [
        ("a", 0, 4.5, "S", "ref", 0, -5, 1.25, None),
        ("b", *[None] * 8),
    ]


def test_station_datums(run):
    entries = [
        {"name": "MSL", "value": 2.5},
        {"name": "GT"},
        {"name": "MSL", "value": 2.6},
    ]
    responses = [
        metadata(
            "a", datums={"units": "feet", "epoch": "1983-2001", "datums": entries}
        ),
        metadata(datums=[]),
    ]
    assert run(
        "station_datums",
        "station_id pos name value units epoch",
        metadata_responses=responses,
    ) == [
        ("a", 0, "MSL", 2.5, "feet", "1983-2001"),
        ("a", 1, "GT", None, "feet", "1983-2001"),
        ("a", 2, "MSL", 2.6, "feet", "1983-2001"),
    ]


def test_station_neighbors(run):
    neighbors = [
        {"id": "a", "distance": 0.0},
        {"id": "b", "distance": 15.3, "lng": -70.0},
        {"name": "no id"},
    ]
    responses = [
        metadata("a", nearby={"stations": neighbors}),
        metadata("b", nearby={"stations": []}),
    ]
    assert run(
        "station_neighbors",
        "station_id pos neighbor_id distance lon is_self",
        metadata_responses=responses,
    ) == [
        ("a", 0, "a", 0.0, None, True),
        ("a", 1, "b", 15.3, -70.0, False),
        ("a", 2, None, None, None, False),
    ]


def test_station_flood_levels(run):
    responses = [
        metadata(
            "a",
            datums=datums("feet"),
            floodlevels={"nos_minor": 10.0, "nws_major": None, "action": 0.0},
        ),
        metadata("b", datums=datums("meters"), floodlevels={"nos_major": 4.0}),
        metadata("c", floodlevels={"nws_minor": 2.0}),
    ]
    assert run(
        "station_flood_levels",
        "station_id threshold value units value_m",
        metadata_responses=responses,
    ) == [
        ("a", "action", 0.0, "feet", 0.0),
        ("a", "nos_minor", 10.0, "feet", 3.048),
        ("b", "nos_major", 4.0, "meters", 4.0),
        ("c", "nws_minor", 2.0, None, None),
    ]


def test_station_publications(run):
    response = metadata(
        products={"products": [{"name": "Tides", "value": "link"}, {"name": "Tides"}]},
        notices={"notices": [{"name": "Closed", "text": " for repair "}]},
        disclaimers=[],
    )
    assert run(
        "station_publications",
        "section pos name content",
        metadata_responses=[response],
    ) == [
        ("notices", 0, "Closed", " for repair "),
        ("products", 0, "Tides", "link"),
        ("products", 1, "Tides", None),
    ]


def test_inventory_eligible(run):
    station_ids = [
        "0123456",
        "0123456",
        "123456",
        "12345678",
        "PUG1515",
        "1234567\n",
        " 234567",
        "１２３４５６７",
        None,
    ]
    responses = [
        make_listing_response({"id": "7654321"}),
        make_listing_response(*({"id": station_id} for station_id in station_ids)),
    ]
    assert run("inventory_eligible", "station_id", catalog_responses=responses) == [
        ("0123456",)
    ]


def test_parse_observation_times(run):
    timestamps = [
        "2024-03-10 02:30",
        "2015-02-29 00:00",
        "2015-01-01 24:00",
        "2015-01-01",
        "2015-01-01 00:00:00",
        "",
        None,
    ]
    responses = [attempt(0, *({"t": t} for t in timestamps))]
    result = run(
        "parse_observation_times",
        "pos t_text t",
        data_requests=[request()],
        series_responses=responses,
    )
    assert result == [
        (pos, text, None if pos else datetime(2024, 3, 10, 2, 30))
        for pos, text in enumerate(timestamps)
    ]


def make_out_of_order_download() -> dict[str, list[dict]]:
    """Build unsorted records with one duplicate within a response, one on a block boundary and one outside its block."""

    def make_record(month_day: str, v: str, **extra_fields: str) -> dict:
        return {"t": f"2015-{month_day} 00:00", "v": v} | extra_fields

    responses = [
        attempt(
            1,
            make_record("02-01", "b"),
            make_record("01-05", "a", q="v"),
            make_record("02-10", "e"),
        ),
        attempt(
            0,
            make_record("01-20", ""),
            make_record("01-05", "a"),
            {"v": "c"},
            make_record("01-20", "d"),
            make_record("02-01", "b"),
        ),
    ]
    return {"data_requests": [request()], "series_responses": responses}


def test_order_series(run):
    result = run(
        "order_series", "row_no block_no pos v_text", **make_out_of_order_download()
    )
    assert result == [(1, 0, 0, ""), (2, 0, 1, "a"), (3, 0, 4, "b"), (4, 1, 2, "e")]


def test_series_head(run):
    responses = [
        attempt(n, *({"t": f"2015-0{n + 1}-{day} 00:00"} for day in (20, 10, 20, 15)))
        for n in (2, 1, 0)
    ]
    result = run(
        "series_head",
        "row_no block_no pos n_rows",
        data_requests=[request()],
        series_responses=responses,
    )
    assert result == [
        (1, 0, 0, 9),
        (2, 0, 1, 9),
        (3, 0, 3, 9),
        (4, 1, 0, 9),
        (5, 1, 1, 9),
    ]


def test_dropped_records(run):
    columns = "block_no pos kept_block_no kept_pos v_text kept_v_text differing_fields"
    assert run("dropped_records", columns, **make_out_of_order_download()) == [
        (0, 3, 0, 0, "d", "", "v"),
        (1, 0, 0, 4, "b", "b", ""),
        (1, 1, 0, 1, "a", "a", "q"),
    ]


def test_most_requested_stations(run):
    station_products = (
        [("a", "wind")] * 397
        + [("a", "unknown")] * 2
        + [("b", "wind"), (None, "wind"), ("b", None)]
    )
    requests = [
        request(n, station_id=station_id, product=product)
        for n, (station_id, product) in enumerate(station_products)
    ]
    result = run(
        "most_requested_stations",
        "station_id product n_requests n_total",
        data_requests=requests,
    )
    assert result == [("a", "unknown", 2, 400), ("a", "wind", 397, 400)]
