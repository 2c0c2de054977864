"""Tables with one reading per series and timestamp. Readings can be loaded in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.operators.series import READING_KEY, normalize_readings
from tideway.sources.keyed_table import KeyedTable
from tideway.sources.output import Output

SERIES_SCHEMA = (
    "station_id string, product string, bin_num int, datum string, units string"
)
SLOT_SCHEMA = f"{SERIES_SCHEMA}, t timestamp_ntz"


def get_archive_table(output: Output, record_schema: str) -> KeyedTable:
    """Return the ``archive`` table, with one row per series and timestamp, partitioned by product and year."""
    schema = f"{SLOT_SCHEMA}, {record_schema}, year int"
    return KeyedTable(
        output.spark,
        output.path("archive"),
        schema,
        [*READING_KEY, "year"],
        ["product"],
        time="t",
    )


def with_year(df: DataFrame) -> DataFrame:
    """Add the archive partition column ``year``, derived from ``t``."""
    return df.withColumn("year", F.year("t"))


class ReadingArchive:
    """The first delivered reading per series and timestamp. If loaded late, it replaces the stored reading."""

    def __init__(self, output: Output):
        value_schema = "v double, s double, d double, g double, f string, q string"
        self.table = get_archive_table(
            output, f"reading_id bigint, {value_schema}, loaded_at timestamp_ntz"
        )

    def load(self, readings: DataFrame) -> None:
        self.table.keep_first(
            with_year(normalize_readings(readings)), "reading_id", bulk=True
        )

    def read(self) -> DataFrame:
        return self.table.read()


class VerifiedLevels:
    """The best available water levels: the latest verified reading, even if null, otherwise the first delivered."""

    def __init__(self, output: Output):
        schema = f"{SLOT_SCHEMA}, reading_id bigint, v double, f string, q string, first_id bigint, first_v double"
        self.table = KeyedTable(
            output.spark, output.path("levels"), schema, READING_KEY, time="t"
        )

    def load(self, readings: DataFrame) -> None:
        reading_id = F.col("reading_id")
        is_verified = F.col("q").eqNullSafe("v")
        precedence = F.struct(
            is_verified,
            F.when(is_verified, reading_id).otherwise(F.bitwise_not(reading_id)),
        )
        columns = ["reading_id", "v", "f", "q"]
        best_reading = F.max_by(F.struct(*columns), precedence)
        self.table.merge(
            normalize_readings(readings, "water_level").withColumns(
                {"first_id": reading_id, "first_v": F.col("v")}
            ),
            F.struct(
                *(best_reading[name].alias(name) for name in columns),
                F.min("first_id").alias("first_id"),
                F.min_by("first_v", "first_id").alias("first_v"),
            ),
        )

    def read(self) -> DataFrame:
        """Return the water levels with their first delivered value and a ``revised`` flag."""
        is_revised = ~F.col("v").eqNullSafe(F.col("first_v"))
        return self.table.read().withColumn("revised", is_revised).drop("first_id")
