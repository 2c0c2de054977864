"""Find stations by bounding box. Bounds are exclusive, and boxes cannot cross the antimeridian."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.patterns.lookup import Lookup
from tideway.patterns.ordered import first_row_per_key

# On each axis, a box uses the smallest of these cell sizes that it spans at most _CELLS_PER_SIDE
# times. Small boxes then join only to nearby stations, and large boxes explode into few rows.
_CELL_DEGREES = (1 / 64, 1 / 8, 1.0, 8.0, 64.0)
_CELLS_PER_SIDE = 8

_AXES = ("lat", "lon")


def inside_box(lat_coords: Sequence[float], lon_coords: Sequence[float]) -> Column:
    """Return whether ``lat`` and ``lon`` each lie strictly between their two bounds, given in either order."""
    if len(lat_coords) != 2 or len(lon_coords) != 2:
        raise ValueError(
            f"A box needs two latitudes and two longitudes, not {lat_coords} and {lon_coords}."
        )
    lat, lon = F.col("lat"), F.col("lon")
    return (
        (lat > min(lat_coords))
        & (lat < max(lat_coords))
        & (lon > min(lon_coords))
        & (lon < max(lon_coords))
    )


def stations_in_bbox(
    stations: DataFrame, lat_coords: Sequence[float], lon_coords: Sequence[float]
) -> DataFrame:
    """Return the stations inside a single bounding box."""
    return stations.filter(inside_box(lat_coords, lon_coords))


def _box_validation_error() -> Column:
    def has_two_bounds(bounds_col: str) -> Column:
        return F.coalesce(
            (F.array_size(bounds_col) == 2) & F.forall(bounds_col, F.isnotnull),
            F.lit(False),
        )

    return F.when(~has_two_bounds("lat_coords"), "invalid_lat_coords").when(
        ~has_two_bounds("lon_coords"), "invalid_lon_coords"
    )


def invalid_boxes(boxes: DataFrame) -> DataFrame:
    """Return the boxes that do not have exactly two non-null bounds per axis, with an ``error_code``."""
    return boxes.withColumn("error_code", _box_validation_error()).filter(
        F.isnotnull("error_code")
    )


def _cell(coordinate: str, axis: str) -> Column:
    # Clamp to limit the number of cells for out-of-range bounds. The exact filter still uses the original values.
    return F.floor(
        F.least(F.greatest(coordinate, F.lit(-360.0)), F.lit(360.0))
        / F.col(f"{axis}_size")
    )


def stations_in_boxes(
    catalog: DataFrame, boxes: DataFrame, *box_columns: str
) -> DataFrame:
    """Return one row per valid box and station inside it, with ``box_columns`` and the station's coordinates.

    Boxes and stations are matched with an equi-join on grid cells. Stations listed more than once
    are deduplicated to their first entry inside the box.
    """
    cells = boxes.filter(_box_validation_error().isNull()).select(
        "box_id", "lat_coords", "lon_coords", *box_columns
    )
    points = catalog.dropna(subset=["station_id", "lat", "lon"])
    is_inside = F.lit(True)
    for axis in _AXES:
        low_col, high_col, bounds_col = f"{axis}_low", f"{axis}_high", f"{axis}_coords"
        candidate_sizes = (
            F.when(F.col(high_col) - F.col(low_col) <= size * _CELLS_PER_SIDE, size)
            for size in _CELL_DEGREES
        )
        cells = (
            cells.withColumns(
                {low_col: F.array_min(bounds_col), high_col: F.array_max(bounds_col)}
            )
            .withColumn(
                f"{axis}_size", F.coalesce(*candidate_sizes, F.lit(_CELL_DEGREES[-1]))
            )
            .withColumn(
                f"{axis}_cell",
                F.explode(F.sequence(_cell(low_col, axis), _cell(high_col, axis))),
            )
            .drop(bounds_col)
        )
        points = points.withColumn(
            f"{axis}_size", F.explode(F.lit(list(_CELL_DEGREES)))
        )
        points = points.withColumn(f"{axis}_cell", _cell(axis, axis))
        is_inside &= (F.col(axis) > F.col(low_col)) & (F.col(axis) < F.col(high_col))

    grid = Lookup(cells, "lat_size", "lat_cell", "lon_size", "lon_cell")
    matches = grid.join(points, spread_by=["area_id", "pos"]).filter(is_inside)
    deduplicated = first_row_per_key(
        matches, ["box_id", "station_id"], ["area_id", "pos"]
    )
    return deduplicated.select("box_id", "station_id", "lat", "lon", *box_columns)
