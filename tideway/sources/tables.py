"""Input tables and their schemas. All timestamps are ``timestamp_ntz`` values in GMT."""

from pyspark.sql import DataFrame, SparkSession

from tideway.sources.files import escape_glob

_CALL_RESULT_SCHEMA = "fetched_at timestamp_ntz, status int, reason string, body string"

SCHEMAS = {
    # Raw time series readings; may contain duplicates for the same series and timestamp.
    "readings": """reading_id bigint, station_id string, product string, bin_num int, datum string,
        units string, t timestamp_ntz, v double, s double, d double, g double, f string, q string,
        loaded_at timestamp_ntz""",
    # Levels in metres above station zero, surveyed at gauges and their control stations over the same days.
    "survey_levels": "level_id bigint, station_id string, t timestamp_ntz, level double",
    # Raw, unvalidated user requests.
    "data_requests": """request_id bigint, station_id string, begin_date string, end_date string,
        product string, datum string, bin_num int, interval_code string, units string,
        time_zone string, submitted_at timestamp_ntz""",
    "search_boxes": """box_id bigint, lat_coords array<double>, lon_coords array<double>,
        first_date date, last_date date""",
    # Response logs for the service's four endpoints.
    "series_responses": f"request_id bigint, block_no int, attempt int, retry_after int, elapsed_ms int, {_CALL_RESULT_SCHEMA}",
    "metadata_responses": f"response_id bigint, station_id string, units string, {_CALL_RESULT_SCHEMA}",
    "inventory_responses": f"response_id bigint, station_id string, {_CALL_RESULT_SCHEMA}",
    "catalog_responses": f"response_id bigint, area_id bigint, {_CALL_RESULT_SCHEMA}",
    # Fixed-size lookup tables, safe to broadcast.
    "product_rules": """product string, needs_datum boolean, needs_bin boolean,
        interval_forbidden boolean, allowed_intervals array<string>, block_days int""",
    "unit_factors": "product string, field_name string, factor double, shift double",
    "tide_arguments": "constituent string, tide_year int, node_factor double, v0u double",
    "zone_names": "zone_code string, iana_name string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(get_table_path(data_dir, name))
    )
