"""Test spatial search and graph traversal against brute-force results on dense and edge-case inputs."""

import math
import random

import pytest

from tests.builders import datums, documents, make_df, metadata, collect_sorted_rows
from tideway.operators import boxes
from tideway.operators.nearest import find_nearest_gauges
from tideway.operators.networks import (
    resolve_datum_control_chains,
    find_station_networks,
)
from tideway.plans import search

CATALOG_SCHEMA = "area_id bigint, pos int, station_id string, lat double, lon double"


def metres_between(a: tuple[float, float], b: tuple[float, float]) -> int:
    def unit_vector(lat: float, lon: float) -> tuple[float, ...]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return math.floor(
        2
        * 6_371_000
        * math.asin(min(1, math.dist(unit_vector(*a), unit_vector(*b)) / 2))
        + 0.5
    )


@pytest.mark.parametrize(
    ("lat_coords", "lon_coords"), [([1, 2, 3], [1, 2]), ([1, 2], [1])]
)
def test_bbox_with_wrong_coordinate_count_is_rejected_before_reading(
    spark, lat_coords, lon_coords
):
    with pytest.raises(ValueError, match="two latitudes and two longitudes"):
        search.stations_in_bbox(
            spark, "no such folder", lat_coords=lat_coords, lon_coords=lon_coords
        )


def test_bbox_excludes_boundary_points(spark):
    coords = {
        "inside": (40.5, -74.0),
        "on the edge": (41.0, -74.2),
        "nowhere": (40.5, None),
    }
    stations_df = make_df(
        spark,
        CATALOG_SCHEMA,
        [{"station_id": name, "lat": y, "lon": x} for name, (y, x) in coords.items()],
    )
    assert collect_sorted_rows(
        boxes.stations_in_bbox(stations_df, [41.0, 40.0], [-74.5, -73.5]), "station_id"
    ) == [("inside",)]


@pytest.mark.usefixtures("salted_joins")
def test_grid_join_matches_brute_force(spark):
    rng = random.Random(2)
    points = [
        (rng.randint(-40, 40) / 8, rng.randint(-40, 40) / 8) for _ in range(200)
    ] + [(89.0, 179.9), (500.0, 0.0)]

    def random_bounds() -> list[float]:
        centre = rng.randint(-40, 40) / 8
        half_width = rng.choice([0, 0.01, 0.125, 0.5, 3, 90, 1e9])
        return rng.sample([centre - half_width, centre + half_width], 2)

    valid_boxes = [
        {"box_id": box_id, "lat_coords": random_bounds(), "lon_coords": random_bounds()}
        for box_id in range(120)
    ]
    invalid_boxes = [
        {"box_id": -1, "lat_coords": coords, "lon_coords": [-9, 9]}
        for coords in (None, [], [-9, None], [-9, 0, 9])
    ]
    entries = [
        {"area_id": 1, "pos": n, "station_id": str(n), "lat": y, "lon": x}
        for n, (y, x) in enumerate(points)
    ]
    expected = sorted(
        (box["box_id"], entry["station_id"])
        for box in valid_boxes
        for entry in entries
        if all(
            min(box[f"{axis}_coords"]) < entry[axis] < max(box[f"{axis}_coords"])
            for axis in ("lat", "lon")
        )
    )
    boxes_df = make_df(spark, "search_boxes", valid_boxes + invalid_boxes)
    matches_df = boxes.stations_in_boxes(
        make_df(spark, CATALOG_SCHEMA, entries), boxes_df
    )
    assert collect_sorted_rows(matches_df, "box_id", "station_id") == expected
    assert boxes.invalid_boxes(boxes_df).count() == len(invalid_boxes)


@pytest.mark.parametrize("max_per_cube", [1000, 12])
def test_nearest_gauges_are_exact_regardless_of_cube_subdivision(spark, max_per_cube):
    rng = random.Random(3)
    clusters = [
        (10.0, 179.99, 0.05),
        (10.3, -179.8, 0.0005),
        (89.5, 0.0, 0.45),
        (-30.0, 20.0, 3.0),
        (10.0, 179.5, 0.0),
    ]
    coords = {
        f"s{cluster_id}-{i}": (
            lat + rng.uniform(-jitter, jitter),
            (lon + rng.uniform(-jitter, jitter) + 180) % 360 - 180,
        )
        for cluster_id, (lat, lon, jitter) in enumerate(clusters)
        for i in range(60)
    }
    gauges = set(rng.sample(sorted(coords), 150))
    expected = []
    for station in sorted(coords.keys() - gauges):
        ranked = sorted(
            (metres_between(coords[station], coords[gauge]), gauge) for gauge in gauges
        )[:3]
        expected += [
            (station, rank, gauge, metres)
            for rank, (metres, gauge) in enumerate(ranked, 1)
            if metres <= 100_000
        ]

    responses = [
        metadata(
            station,
            lat=lat,
            lng=lon,
            **{"datums" if station in gauges else "bins": None},
        )
        for station, (lat, lon) in coords.items()
    ]
    documents_df = documents(spark, *responses, metadata("half", lat=10.0, datums=None))
    assert (
        collect_sorted_rows(
            find_nearest_gauges(documents_df, max_per_cube=max_per_cube)
        )
        == expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_finds_connected_components_in_chain_and_star_graphs(spark):
    chain = random.Random(4).sample([f"c{i:03d}" for i in range(200)], 200)
    spokes = [f"h{i:03d}" for i in range(100)]
    adjacency = {src: [dst] for src, dst in zip(chain, chain[1:])}
    adjacency |= {spoke: ["hub", "hub", spoke] for spoke in spokes}
    adjacency |= {"alone": ["alone", None], "🌊": ["ｚ"]}
    responses = [
        metadata(src, nearby={"stations": [{"id": dst} for dst in neighbours]})
        for src, neighbours in adjacency.items()
    ]
    networks = [chain, [*spokes, "hub"], ["alone"], ["🌊", "ｚ"]]
    expected = sorted(
        (station, min(network), len(network))
        for network in networks
        for station in network
    )
    assert (
        collect_sorted_rows(find_station_networks(documents(spark, *responses)))
        == expected
    )


def test_control_chains_of_any_length_resolve_to_rooted_broken_or_loop(spark):
    controls = {
        f"{chain}{i}": f"{chain}{i - 1}" for chain in "rbl" for i in range(1, 70)
    }
    controls |= {"r0": "", "b0": "no gauge", "l0": "l4", "own": "own", "none": None}
    responses = [
        metadata(station, datums=datums(control=control))
        for station, control in controls.items()
    ]
    expected = [("own", "rooted", "own", 0), ("none", "rooted", "none", 0)]
    for n in range(70):
        expected += [
            (f"r{n}", "rooted", "r0", n),
            (f"b{n}", "broken", None, None),
            (f"l{n}", "loop", None, None),
        ]
    documents_df = documents(spark, *responses, metadata("no gauge", bins=[]))
    assert collect_sorted_rows(resolve_datum_control_chains(documents_df)) == sorted(
        expected
    )
