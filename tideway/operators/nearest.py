"""Exact nearest-neighbor search on the sphere that avoids all-pairs comparisons in dense regions.

Space is partitioned into a grid of cubes. Each station starts with the few coarse cubes that its search radius
intersects. While any cube contains too many gauges, the grid is subdivided, and cubes that cannot contain
one of a station's nearest gauges are pruned. Great-circle distances are computed only for the remaining candidates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.functions.geo import to_cartesian, great_circle_metres
from tideway.patterns.lookup import Lookup
from tideway.patterns.ordered import top_n_per_key
from tideway.patterns.staging import checkpoint

_AXES = ("x", "y", "z")
_SUBDIVISION = 4

# Distances are rounded to whole metres for ranking, so a gauge slightly further away can still tie.
_TOLERANCE_M = 1.5


def find_nearest_gauges(
    documents: DataFrame, k: int = 3, radius_m: int = 100_000, max_per_cube: int = 256
) -> DataFrame:
    """Find the ``k`` nearest gauges within ``radius_m`` of each non-gauge station that has coordinates.

    ``max_per_cube`` trades off join count against distance comparisons and does not affect the result.
    """
    stations = checkpoint(
        documents.dropna(subset=["lat", "lon"])
        .select(
            "station_id",
            "lat",
            "lon",
            (F.col("kind") == "water_level").alias("is_gauge"),
        )
        .withColumns(to_cartesian("lat", "lon"))
    )
    # Among gauges with identical coordinates, only the first k by id can appear in any station's result.
    gauges = checkpoint(
        top_n_per_key(stations.filter("is_gauge"), ["lat", "lon"], ["station_id"], k)
    )

    search_radius = radius_m + _TOLERANCE_M
    cube_size = 2 ** int(2 * search_radius).bit_length()
    candidates = _explode_nearby_cubes(
        stations.filter(~F.col("is_gauge")), search_radius, cube_size
    )
    while cube_size > 1 and _max_gauges_per_cube(gauges, cube_size) > max_per_cube:
        candidates = _subdivide(candidates, gauges, cube_size, k, search_radius)
        cube_size /= _SUBDIVISION

    gauges_by_cube = gauges.select(
        _cube_key(cube_size).alias("cube"),
        F.struct("station_id", "lat", "lon").alias("gauge"),
    )
    distance = F.floor(
        great_circle_metres("lat", "lon", "gauge.lat", "gauge.lon") + 0.5
    )
    pairs = (
        Lookup(gauges_by_cube, "cube")
        .join(candidates, spread_by="station_id")
        .select(
            "station_id",
            F.col("gauge.station_id").alias("gauge_id"),
            distance.alias("distance_m"),
        )
        .filter(F.col("distance_m") <= radius_m)
    )
    nearest = top_n_per_key(
        pairs, ["station_id"], ["distance_m", "gauge_id"], k, "nearness"
    )
    return nearest.select("station_id", "nearness", "gauge_id", "distance_m")


def _cube_key(cube_size: float) -> Column:
    return F.struct(
        *(F.floor(F.col(axis) / cube_size).alias(f"cube_{axis}") for axis in _AXES)
    )


def _explode_nearby_cubes(
    stations: DataFrame, search_radius: float, cube_size: float
) -> DataFrame:
    """Return one row per station and cube within ``search_radius`` on every axis (at most eight per station)."""
    for axis in _AXES:
        indices = F.sequence(
            F.floor((F.col(axis) - search_radius) / cube_size),
            F.floor((F.col(axis) + search_radius) / cube_size),
        )
        stations = stations.withColumn(f"cube_{axis}", F.explode(indices))
    cube = F.struct(*(f"cube_{axis}" for axis in _AXES))
    return stations.select("station_id", "lat", "lon", *_AXES, cube.alias("cube"))


def _max_gauges_per_cube(gauges: DataFrame, cube_size: float) -> int:
    return (
        gauges.groupBy(_cube_key(cube_size)).count().agg(F.max("count")).first()[0] or 0
    )


def _subdivide(
    candidates: DataFrame,
    gauges: DataFrame,
    cube_size: float,
    k: int,
    search_radius: float,
) -> DataFrame:
    """Split each candidate cube into subcubes, keeping those that may contain one of the ``k`` nearest gauges.

    Euclidean and great-circle distances give the same ordering. Once subcubes containing ``k`` gauges lie
    entirely within some distance of a station, any subcube entirely beyond that distance can be pruned.
    """
    subcubes = gauges.groupBy(
        _cube_key(cube_size).alias("cube"),
        _cube_key(cube_size / _SUBDIVISION).alias("part"),
    ).agg(
        F.count("*").alias("n_gauges"),
        *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
    )
    axis_offsets = [
        (F.col(f"min_{axis}") - F.col(axis), F.col(axis) - F.col(f"max_{axis}"))
        for axis in _AXES
    ]
    min_distance = F.sqrt(
        sum(F.greatest(below, above, F.lit(0.0)) ** 2 for below, above in axis_offsets)
    )
    max_distance = F.sqrt(
        sum(F.least(below, above) ** 2 for below, above in axis_offsets)
    )

    station_window = Window.partitionBy("station_id")
    kth_distance_bound = F.min(F.when(F.col("n_within") >= k, F.col("furthest"))).over(
        station_window
    )
    return (
        Lookup(subcubes, "cube")
        .join(candidates, spread_by="station_id")
        .withColumns({"nearest": min_distance, "furthest": max_distance})
        .filter(F.col("nearest") <= search_radius)
        .withColumn(
            "n_within", F.sum("n_gauges").over(station_window.orderBy("furthest"))
        )
        .withColumn(
            "bound", F.coalesce(kth_distance_bound + _TOLERANCE_M, F.lit(search_radius))
        )
        .filter(F.col("nearest") <= F.col("bound"))
        .select("station_id", "lat", "lon", *_AXES, F.col("part").alias("cube"))
    )
