"""Default rules for the service's products, for users without their own ``product_rules`` table."""

from pyspark.sql import DataFrame, SparkSession

from tideway.sources.tables import SCHEMAS

# product, needs_datum, needs_bin, interval_forbidden, allowed_intervals (None: any), block_days
_RULES = [
    ("water_level", True, False, True, None, 31),
    ("hourly_height", True, False, True, None, 365),
    ("high_low", True, False, False, None, 365),
    ("daily_mean", True, False, False, None, 31),
    ("monthly_mean", True, False, False, None, 31),
    ("one_minute_water_level", True, False, True, None, 31),
    (
        "predictions",
        True,
        False,
        False,
        ["h", "1", "5", "10", "15", "30", "60", "hilo"],
        31,
    ),
    ("datums", False, False, False, None, 31),
    ("air_gap", False, False, False, None, 31),
    ("air_temperature", False, False, False, None, 31),
    ("water_temperature", False, False, False, None, 31),
    ("wind", False, False, False, None, 31),
    ("air_pressure", False, False, False, None, 31),
    ("conductivity", False, False, False, None, 31),
    ("visibility", False, False, False, None, 31),
    ("humidity", False, False, False, None, 31),
    ("salinity", False, False, False, None, 31),
    ("currents", False, True, False, ["6", "h"], 31),
    (
        "currents_predictions",
        False,
        True,
        False,
        ["h", "1", "6", "10", "30", "60", "max_slack"],
        31,
    ),
    ("ofs_water_level", False, False, False, None, 31),
]


def build_default_product_rules(spark: SparkSession) -> DataFrame:
    """Return the request rules for the 20 products. To support a new product, add a row to ``_RULES``."""
    return spark.createDataFrame(_RULES, SCHEMAS["product_rules"])
