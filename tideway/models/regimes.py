"""Cluster gauges into tidal regimes by the amplitudes of their four main constituents.

Uses k-means initialized from M2 quantile buckets instead of at random, which MLlib's DataFrame API
does not support. The result is therefore deterministic and never worse than the initial quantile
split.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.functions.measures import lookup_first_match, to_metres
from tideway.patterns.ordered import with_range_slices

AMPLITUDES = ["m2", "s2", "k1", "o1"]

# The fit has converged when no centroid moves more than this many metres.
_TOLERANCE_M = 0.0004

Centroids = list[list[float]]


def extract_main_amplitudes(documents: DataFrame) -> DataFrame:
    """Return the amplitudes in metres for stations that list all four main constituents."""
    constituents = F.col("tidal_constituents.HarmonicConstituents")
    units = F.col("tidal_constituents.units")
    names = constituents["name"]
    amplitudes = constituents["amplitude"]
    amplitude_columns = (
        to_metres(lookup_first_match(names, amplitudes, name.upper()), units).alias(
            name
        )
        for name in AMPLITUDES
    )
    return documents.select("station_id", *amplitude_columns).dropna()


def cluster_regimes(amplitudes: DataFrame, k: int = 4) -> DataFrame:
    """Add ``cluster_no``. Each iteration runs one aggregation and collects only the ``k`` centroids."""
    points = with_range_slices(amplitudes, "m2", "station_id")
    assigned = _assign_quantile_buckets(points, k)
    centroids: Centroids = []
    while new_centroids := _compute_centroids(assigned):
        if (
            len(new_centroids) == len(centroids)
            and max(map(math.dist, new_centroids, centroids)) <= _TOLERANCE_M
        ):
            break
        centroids = _reseed_empty_clusters(points, new_centroids, k)
        assigned = _assign_clusters(points, centroids)
    return assigned.select(*amplitudes.columns, "cluster_no")


def regime_centres(clustered: DataFrame) -> DataFrame:
    """Return each regime's station count, mean amplitudes and form factor, which is high for diurnal tides."""
    return (
        clustered.groupBy("cluster_no")
        .agg(
            F.count("*").alias("n_stations"),
            *(F.avg(name).alias(name) for name in AMPLITUDES),
        )
        .withColumn(
            "form_factor",
            F.try_divide(F.col("k1") + F.col("o1"), F.col("m2") + F.col("s2")),
        )
    )


def _assign_quantile_buckets(points: DataFrame, k: int) -> DataFrame:
    """Assign buckets like ``ntile``, using per-slice row counts to avoid sorting all points in one task."""
    slice_sizes = dict(points.groupBy("slice").count().collect())
    offsets = [
        0,
        *accumulate(
            slice_sizes.get(slice_no, 0)
            for slice_no in range(max(slice_sizes, default=0) + 1)
        ),
    ]
    bucket_size, remainder = divmod(offsets[-1], k)
    bucket_starts = [
        bucket * bucket_size + min(bucket, remainder) for bucket in range(1, k)
    ]
    rank = (
        F.get(F.lit(offsets), "slice")
        + F.expr("row_number() OVER (PARTITION BY slice ORDER BY m2, station_id)")
        - 1
    )
    bucket_no = sum(
        ((F.col("rank") >= start).cast("int") for start in bucket_starts), F.lit(0)
    )
    return points.withColumn("rank", rank).withColumn("cluster_no", bucket_no)


def _compute_centroids(assigned: DataFrame) -> Centroids:
    return [
        list(row[1:])
        for row in sorted(assigned.groupBy("cluster_no").avg(*AMPLITUDES).collect())
    ]


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the ``cluster_no`` of the nearest centroid and the ``squared_distance`` to it.

    The centroids are passed as a single array, so every iteration reuses the same generated code.
    """
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    squared_distance_sql = " + ".join(
        f"pow({name} - centre[{i}], 2)" for i, name in enumerate(AMPLITUDES)
    )
    candidates_sql = f"transform(array({centroids_sql}), (centre, cluster_no) -> struct({squared_distance_sql}, cluster_no))"
    return points.selectExpr(
        "*",
        f"inline(array(array_min({candidates_sql}))) AS (squared_distance, cluster_no)",
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Reseed empty clusters with the points furthest from any centroid, stopping if all points lie on one."""
    while len(centroids) < k:
        furthest = (
            _assign_clusters(points, centroids)
            .orderBy(F.desc("squared_distance"), "station_id")
            .first()
        )
        if furthest.squared_distance < 1e-24:
            break
        centroids = [*centroids, [furthest[name] for name in AMPLITUDES]]
    return centroids
