"""Find the time ranges still missing after combining all requests in a bulk download."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.operators.requests import ARGUMENT_COLUMNS, normalize_arguments
from tideway.operators.responses import is_ok
from tideway.patterns.lookup import Lookup
from tideway.patterns.ordered import with_preceding_aggregate
from tideway.patterns.slices import slice_of, slices_between
from tideway.patterns.staging import checkpoint

# Failed blocks have weight 1 and successful blocks have this weight, so the sum is positive
# only at times covered by a failed block and no successful block.
_SUCCESS_WEIGHT = -(1 << 31)


def build_station_gap_report(responses: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per maximal interval covered by failed blocks but no successful block.

    Blocks are grouped by their normalized arguments. Each row includes the station ``name``,
    the number of affected requests and the first affected request id.
    """
    blocks = checkpoint(
        normalize_arguments(responses)
        .filter("block_begin < block_end")
        .select(
            F.struct(*ARGUMENT_COLUMNS).alias("call"),
            "request_id",
            "block_begin",
            "block_end",
            is_ok().alias("good"),
        )
    )
    gaps = Lookup(
        _find_unfilled_gaps(blocks).withColumn(
            "slice", slices_between("gap_begin", "gap_end")
        ),
        "call",
        "slice",
    )
    failed_blocks = blocks.filter("NOT good").withColumn(
        "slice", slices_between("block_begin", "block_end")
    )
    gap_stats = (
        gaps.join(failed_blocks, spread_by="request_id")
        .filter("block_begin < gap_end AND gap_begin < block_end")
        .groupBy("call", "gap_begin", "gap_end")
        .agg(
            F.count_distinct("request_id").alias("n_requests"),
            F.min("request_id").alias("first_request_id"),
        )
    )
    station_names = Lookup(documents.select("station_id", "name"), "station_id")
    gap_rows = gap_stats.select("call.*", "*")
    failed_station_ids = failed_blocks.select("call.station_id")
    report = station_names.join(
        gap_rows, "left", spread_by="gap_begin", skewed_like=failed_station_ids
    )
    return report.select(
        *ARGUMENT_COLUMNS,
        "gap_begin",
        "gap_end",
        "name",
        "n_requests",
        "first_request_id"
    )


def _find_unfilled_gaps(blocks: DataFrame) -> DataFrame:
    """Find gaps with a sweep line over each call's block boundaries, computing the running weight sum by time slice."""
    weight = F.when(F.col("good"), _SUCCESS_WEIGHT).otherwise(1).cast("long")
    boundaries = checkpoint(
        blocks.unpivot(["call", "good"], ["block_begin", "block_end"], "side", "t")
        .groupBy("call", "t")
        .agg(
            F.sum(
                F.when(F.col("side") == "block_begin", weight).otherwise(-weight)
            ).alias("change")
        )
        .withColumn("slice", slice_of("t"))
    )
    running_totals = with_preceding_aggregate(
        boundaries, "before", F.sum, "change", keys=["call"], order="t"
    ).fillna({"before": 0})
    transitions = checkpoint(
        running_totals.filter("(before > 0) != (before + change > 0)")
    )
    intervals = with_preceding_aggregate(
        transitions, "gap_begin", F.max, "t", keys=["call"], order="t"
    )
    return intervals.filter("before > 0").select(
        "call", "gap_begin", F.col("t").alias("gap_end")
    )
