"""Jobs that report data availability from each station's latest inventory response."""

from pyspark.sql import DataFrame, SparkSession

from tideway.operators import inventory
from tideway.patterns.staging import checkpoint
from tideway.plans.inputs import Inputs
from tideway.sources.output import Output


def _inventories(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.get_latest_inventories(
        Inputs(spark, data_dir).table("inventory_responses")
    )


def inventory_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog stations eligible for inventory requests, to avoid calls that would always fail."""
    return (
        inventory.inventory_eligible(Inputs(spark, data_dir).catalog)
        .select("station_id")
        .distinct()
    )


def parse_inventory_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the inventories into ordered, typed periods."""
    return inventory.explode_inventory_segments(_inventories(spark, data_dir)).drop(
        "first_text", "last_text"
    )


def inventory_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the available date range for each station and data product.

    Writes ``coverage`` and ``inventory_failures``.
    """
    inventories = checkpoint(_inventories(spark, data_dir))
    written = Output(spark, output).write_all(
        coverage=inventory.compute_inventory_coverage(
            inventory.explode_inventory_segments(inventories)
        ),
        inventory_failures=inventory.inventory_failures(inventories),
    )
    return written["coverage"]


def inventory_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps between inventory periods for each station and data product."""
    return inventory.find_inventory_gaps(
        inventory.explode_inventory_segments(_inventories(spark, data_dir))
    )
