"""Parse successful responses into records, and deduplicate them into series with one row per timestamp.

Each record stores everything the service sent in the ``fields`` map, so blocks with different fields
align by name and no product needs its own schema.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.functions.nested import flat_map
from tideway.functions.text import is_integer, null_if_empty, to_number
from tideway.functions.times import truncate_to_month, parse_minute
from tideway.operators.answers import choose_by_record_key
from tideway.operators.responses import is_ok
from tideway.patterns.bloom import might_contain
from tideway.patterns.lookup import Lookup
from tideway.patterns.ordered import first_row_per_key, with_preceding_aggregate
from tideway.patterns.staging import checkpoint, evaluate_once
from tideway.sources.transport import BLOCK_KEY

ARRIVAL_ORDER = ["block_no", "pos"]

# A record's timestamp is within its block (INSIDE), on a boundary with an adjacent block (BORDER), or out of
# range (STRAY). REPEAT marks a record with the same timestamp as an earlier one in the same response.
DEDUP_STATUS_COLUMN = "standing"
INSIDE, BORDER, STRAY, REPEAT = range(4)
# Out-of-range records are a small share of all records, so their Bloom filter is oversized by this factor.
_SPARE_BITS = 16


def decode_bodies(responses: DataFrame) -> DataFrame:
    """Replace the ``body`` of classified responses with a ``records`` array, which is null for failed responses.

    Nested objects in a record are flattened into fields with dotted names, like ``wind.speed``.
    """
    # Both parsers agree on flat records. Nesting is only possible if an object-valued field follows a "[".
    may_be_nested = F.col("body").rlike(r"\A[^\[]*+(?:[^:]*+:(?!\s*+\{))*+[^:]*+:")
    flattened = F.transform(parse_record_array("string"), flat_map)
    records = F.when(may_be_nested, flattened).otherwise(
        parse_record_array("map<string,string>")
    )
    return responses.withColumn("records", records).drop("body")


def parse_record_array(element_type: str) -> Column:
    """Parse a classified response's records as an array of ``element_type``, or return null if it failed."""

    def parse_key(key: str) -> Column:
        return F.from_json("body", f"{key} array<{element_type}>")[key]

    return F.when(
        is_ok(), choose_by_record_key(parse_key("predictions"), parse_key("data"))
    )


def decode_observations(responses: DataFrame) -> DataFrame:
    """Explode successful responses into one row per record, with its ``fields`` and its index ``pos``."""
    decoded = responses if "records" in responses.columns else decode_bodies(responses)
    # A non-outer posexplode would make Catalyst decode each body again to filter out empty arrays.
    exploded = decoded.select("*", F.posexplode_outer("records").alias("pos", "fields"))
    return exploded.filter(F.isnotnull("pos")).drop("records")


def parse_observation_times(records: DataFrame) -> DataFrame:
    """Move the field ``t`` out of ``fields``, into ``t_text`` and the timestamp ``t`` (null if invalid)."""
    return (
        records.withColumn("t_text", F.col("fields")["t"])
        .withColumn("t", parse_minute("t_text"))
        .withColumn("fields", F.map_filter("fields", lambda name, _: name != "t"))
    )


def with_month_starts(records: DataFrame) -> DataFrame:
    """Set ``t`` to the start of the month for monthly means, which have ``year`` and ``month`` but no timestamp."""
    fields = (F.col("fields")[name] for name in ("year", "month"))
    year, month = (F.when(is_integer(text), text.try_cast("int")) for text in fields)
    is_valid_monthly = (
        (F.col("product") == "monthly_mean")
        & year.between(1, 9999)
        & month.between(1, 12)
    )
    month_start = F.make_date(year, month, F.lit(1)).cast("timestamp_ntz")
    updates = {"t": month_start} | (
        {DEDUP_STATUS_COLUMN: F.lit(STRAY)}
        if DEDUP_STATUS_COLUMN in records.columns
        else {}
    )
    return records.withColumns(
        {
            name: F.when(is_valid_monthly, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def extract_records(responses: DataFrame) -> DataFrame:
    """Extract all records from successful responses and parse their timestamps."""
    return parse_observation_times(decode_observations(responses))


def explode_with_dedup_status(decoded: DataFrame) -> DataFrame:
    """Explode decoded responses (one per block) into records with a parsed timestamp and dedup status (``standing``).

    A response without records yields one row with a null ``pos``.
    """
    with_times = evaluate_once(
        decoded, _times=F.transform("records", lambda record: record["t"])
    )
    flagged_records = F.arrays_zip(
        "records", _flag_duplicates(F.col("_times")).alias("is_repeat")
    )
    exploded = with_times.select(
        "*", F.posexplode_outer(flagged_records).alias("pos", "_record")
    ).drop("records", "_times")
    exploded = parse_observation_times(
        exploded.withColumn("fields", F.col("_record.records"))
    )
    return exploded.withColumn(
        DEDUP_STATUS_COLUMN,
        F.when(F.col("_record.is_repeat"), REPEAT).otherwise(standing()),
    ).drop("_record")


def standing() -> Column:
    """Classify ``t`` against its block's range. A request's first block has no lower bound, its last no upper bound."""
    t = F.col("t")
    begin = F.when(F.col("block_no") > 0, F.col("block_begin"))
    end = F.when(F.col("block_no") < F.col("n_blocks") - 1, F.col("block_end"))
    return (
        F.when((t < begin) | (t > end), STRAY)
        .when(t.isin(begin, end), BORDER)
        .otherwise(INSIDE)
        .alias(DEDUP_STATUS_COLUMN)
    )


def _flag_duplicates(values: Column) -> Column:
    """Flag each array element that duplicates an earlier one. Return an empty array if there are no duplicates."""

    def sort_with_index(array: Column) -> Column:
        return F.sort_array(
            F.transform(
                array,
                lambda value, index: F.struct(value.alias("value"), index.alias("at")),
            )
        )

    def build_flags(sorted_entries: Column) -> Column:
        def flag_entry(entry: Column, rank: Column) -> Column:
            return F.struct(
                entry["at"],
                (entry["value"] == F.get(sorted_entries, rank - 1)["value"]).alias(
                    "is_repeat"
                ),
            )

        return F.sort_array(F.transform(sorted_entries, flag_entry))["is_repeat"]

    has_duplicates = F.size(F.array_distinct(values)) < F.size(values)
    return F.when(
        has_duplicates, F.transform(F.array(sort_with_index(values)), build_flags)[0]
    ).otherwise(F.array())


def untimed_records(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the records without a valid timestamp, such as monthly means, with all their fields for inspection."""
    return records.filter(F.isnull("t")).select(
        *BLOCK_KEY, *extra_cols, "pos", "t_text", "fields"
    )


def dedup_first(records: DataFrame) -> DataFrame:
    """Deduplicate by request and valid timestamp, keeping the entire first record even if its values are empty.

    This removes duplicates at shared block boundaries and the second occurrence of a repeated local hour.

    For materialized :func:`explode_with_dedup_status` output, only possible duplicates are shuffled: boundary
    records, out-of-range records, and Bloom filter matches for the latter. The rest are kept or dropped in place.
    """
    keys = ["request_id", "t"]
    timestamped = records.filter(F.isnotnull("t"))
    status = F.col(DEDUP_STATUS_COLUMN)
    if DEDUP_STATUS_COLUMN not in records.columns:
        return first_row_per_key(timestamped, keys, ARRIVAL_ORDER)
    out_of_range = timestamped.filter(status == STRAY)
    may_have_duplicate = might_contain(
        out_of_range, keys, _SPARE_BITS * out_of_range.count()
    )
    candidates = timestamped.filter(
        status.isin(BORDER, STRAY) | ((status == INSIDE) & may_have_duplicate)
    )
    return (
        timestamped.filter((status == INSIDE) & ~may_have_duplicate)
        .union(first_row_per_key(candidates, keys, ARRIVAL_ORDER))
        .drop(DEDUP_STATUS_COLUMN)
    )


def dropped_records(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the duplicates that :func:`dedup_first` drops, each paired with the record it keeps.

    Expects materialized :func:`explode_with_dedup_status` output. ``differing_fields`` lists the fields that
    differ, treating missing ones as null, and is empty for an exact duplicate. At least one record of any
    duplicate pair has a status other than ``INSIDE``, so only those timestamps are shuffled.
    """
    keys = ["request_id", "t"]
    timestamped = records.filter(F.isnotnull("t"))
    flagged = timestamped.filter(F.col(DEDUP_STATUS_COLUMN) != INSIDE)
    candidates = checkpoint(
        timestamped.filter(might_contain(flagged, keys, _SPARE_BITS * flagged.count()))
    )
    first_records = first_row_per_key(candidates, keys, ARRIVAL_ORDER).select(
        *keys, F.struct(*ARRIVAL_ORDER, "fields").alias("kept")
    )
    fields = F.col("fields")
    kept_fields = F.col("kept.fields")
    field_names = F.array_sort(
        F.array_union(F.map_keys(fields), F.map_keys(kept_fields))
    )
    differing_fields = F.filter(
        field_names, lambda name: ~fields[name].eqNullSafe(kept_fields[name])
    )
    joined = Lookup(first_records, *keys).join(candidates, spread_by=ARRIVAL_ORDER)
    return joined.filter("block_no != kept.block_no OR pos != kept.pos").select(
        *keys,
        *extra_cols,
        *ARRIVAL_ORDER,
        *(F.col("kept")[name].alias(f"kept_{name}") for name in ARRIVAL_ORDER),
        fields["v"].alias("v_text"),
        kept_fields["v"].alias("kept_v_text"),
        F.array_join(differing_fields, ",").alias("differing_fields"),
    )


def explode_fields(records: DataFrame) -> DataFrame:
    """Explode ``fields`` into one row per record and field, with ``field_name`` and ``field_value``."""
    return records.select(
        "*", F.explode("fields").alias("field_name", "field_value")
    ).drop("fields")


def number_field(name: str) -> Column:
    """Extract a field as a number, or null if it is not numeric."""
    return to_number(F.col("fields")[name]).alias(name)


def text_field(name: str) -> Column:
    """Extract a field as a string, or null if it is missing or empty."""
    return null_if_empty(F.col("fields")[name]).alias(name)


def union_blocks(*dfs: DataFrame) -> DataFrame:
    """Union separately loaded DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def order_series(series: DataFrame) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each request in arrival order."""
    blocks = checkpoint(series.withColumn("slice", F.col("block_no")))
    with_counts = with_preceding_aggregate(
        blocks, "n_before", F.sum, F.lit(1), keys=["request_id"], order="pos"
    )
    return with_counts.withColumn("row_no", F.coalesce("n_before", F.lit(0)) + 1).drop(
        "slice", "n_before"
    )


def series_head(series: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of each request in arrival order, with ``row_no`` and the request's ``n_rows``.

    Each block is limited to its first ``n`` rows before the per-request window is applied.
    """
    by_block = Window.partitionBy(*BLOCK_KEY)
    by_request = Window.partitionBy("request_id")
    block_row_no = F.col("_place")
    return (
        series.withColumns(
            {
                "_place": F.row_number().over(by_block.orderBy("pos")),
                "_size": F.count("*").over(by_block),
            }
        )
        .filter(block_row_no <= n)
        .withColumn("row_no", F.row_number().over(by_request.orderBy(*ARRIVAL_ORDER)))
        .withColumn(
            "n_rows", F.sum(F.when(block_row_no == 1, F.col("_size"))).over(by_request)
        )
        .filter(F.col("row_no") <= n)
        .drop("_place", "_size")
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Find the fields that ``appeared`` or ``vanished`` between a product's successive months of responses."""
    # A null field name is a sentinel for the record itself, so one pass counts both fields and records.
    field_names = F.concat(F.array(F.lit(None).cast("string")), F.map_keys("fields"))
    counts = checkpoint(
        records.select(
            "product",
            truncate_to_month("fetched_at").alias("month"),
            F.explode_outer(field_names).alias("field_name"),
        )
        .groupBy("product", "month", "field_name")
        .agg(F.count("*").alias("n_records"))
    )
    by_month = Window.partitionBy("product", "field_name").orderBy("month")
    counts = counts.withColumns(
        {
            "before": F.lag("month").over(by_month),
            "after": F.lead("month").over(by_month),
        }
    )
    monthly_totals = counts.filter(F.isnull("field_name")).select(
        "product", "month", F.struct("n_records", "before", "after").alias("all")
    )

    def detect_change(
        change_type: str, adjacent_col: str, earlier: str, later: str
    ) -> Column:
        is_field_missing = F.isnotnull(f"all.{adjacent_col}") & ~F.col(
            f"all.{adjacent_col}"
        ).eqNullSafe(F.col(adjacent_col))
        month_cols = F.col(later).alias("month_start"), F.col(earlier).alias(
            "previous_month"
        )
        return F.when(
            is_field_missing,
            F.struct(*month_cols, F.lit(change_type).alias("change_type")),
        )

    changes = F.array(
        detect_change("appeared", "before", earlier="all.before", later="month"),
        detect_change("vanished", "after", earlier="month", later="all.after"),
    )
    return (
        counts.filter(F.isnotnull("field_name"))
        .join(monthly_totals, ["product", "month"])
        .select(
            "*",
            F.inline(F.array_compact(changes)),
            (F.col("n_records") / F.col("all.n_records")).alias("share"),
        )
        .select(
            "product",
            "month_start",
            "field_name",
            "previous_month",
            "change_type",
            "n_records",
            "share",
        )
    )
