"""Unit conversions, vertical datums and statistical helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideway.functions import ColumnOrName, as_column

METRES_PER_FOOT = 0.3048
METRES_PER_NAUTICAL_MILE = 1852

# Vertical datums that the service supports for water levels.
DATUMS = (
    "CRD",
    "IGLD",
    "LWD",
    "MHHW",
    "MHW",
    "MTL",
    "MSL",
    "MLW",
    "MLLW",
    "NAVD",
    "STND",
)

# Station datum entries that are time intervals in hours rather than heights.
HOURLY_DATUMS = ("HWI", "LWI")

# Maps datum names used in requests to those used in station documents, where they differ.
_DATUM_ALIASES = {"NAVD": "NAVD88"}

# Heights in metres are compared at this many decimal places so that floating-point error cannot break ties.
LEVEL_DECIMALS = 7


def metres_per_unit(units: ColumnOrName) -> Column:
    """Return the conversion factor to metres. Time series use ``english`` where station documents use ``feet``."""
    return F.when(as_column(units).isin("english", "feet"), METRES_PER_FOOT).otherwise(
        1.0
    )


def to_metres(height: ColumnOrName, units: ColumnOrName) -> Column:
    """Convert a height from ``units`` to metres."""
    return as_column(height) * metres_per_unit(units)


def from_metres(height: ColumnOrName, units: ColumnOrName) -> Column:
    """Convert a height from metres to ``units``."""
    return as_column(height) / metres_per_unit(units)


def to_metres_per_second(speed: ColumnOrName, units: ColumnOrName) -> Column:
    """Convert a wind speed to m/s. Speeds in ``english`` units are in knots."""
    speed = as_column(speed)
    return F.when(
        as_column(units) == "english", speed * METRES_PER_NAUTICAL_MILE / 3600
    ).otherwise(speed)


def to_east_north(speed: ColumnOrName, degrees: ColumnOrName) -> tuple[Column, Column]:
    """Return the east and north components of a vector whose direction is measured clockwise from north."""
    angle = F.radians(degrees)
    return as_column(speed) * F.sin(angle), as_column(speed) * F.cos(angle)


def lookup_first_match(keys: Column, values: Column, key: Column | str) -> Column:
    """Return the element of ``values`` at the first index of ``key`` in ``keys``, or null if not found."""
    return F.get(values, (F.array_position(keys, key) - 1).cast("int"))


def datum_heights(datums: ColumnOrName) -> Column:
    """Map each of :data:`DATUMS` present in a ``datums`` section to its height in metres above station zero."""
    section = as_column(datums)
    names = section["datums"]["name"]
    values = section["datums"]["value"]
    lookup_names = F.lit([_DATUM_ALIASES.get(datum, datum) for datum in DATUMS])
    heights = F.transform(
        lookup_names,
        lambda name: to_metres(
            lookup_first_match(names, values, name), section["units"]
        ),
    )
    return F.map_filter(
        F.map_from_arrays(F.lit(list(DATUMS)), heights),
        lambda _, height: height.isNotNull(),
    )


def peak_key(value: ColumnOrName) -> Column:
    """Return a ``(negated, t)`` sort key whose minimum is the highest ``value``, with ties broken by earliest time."""
    return F.struct((-as_column(value)).alias("negated"), "t")


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return a Pearson correlation aggregate that yields null instead of raising if either column is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
