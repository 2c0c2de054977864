"""Builders for small input tables. All stations, readings and responses in the tests are synthetic."""

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideway.operators.documents import get_latest_documents
from tideway.operators.requests import validate_requests
from tideway.patterns.slices import SLICE_MINUTES
from tideway.sources.products import build_default_product_rules
from tideway.sources.tables import SCHEMAS, get_table_path

STATION_ID = "1000001"

# A time slice boundary, on the day daylight saving time starts in the test session's time zone.
START_TIME = datetime(2024, 3, 10)
assert (START_TIME - datetime(1970, 1, 1)) % timedelta(
    minutes=SLICE_MINUTES
) == timedelta(0)

# Deliberately malformed suffixes for a JSON body. Each could continue or close an enclosing JSON structure.
JSON_SUFFIXES = (
    "}",
    "]",
    ',"x":1',
    "}]]<html>",
    '},{"a":1',
    ', "error": {"message":"no"}',
    ',"x"',
    ',"x"]<html>',
)

_ids = count(1)


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def _to_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame. ``schema`` is an input table name or a DDL string. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_input_tables(
    spark: SparkSession, data_dir: Path, **tables: list[dict]
) -> str:
    """Write all input tables using the given rows and the default product rules. Other tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = (
            build_default_product_rules(spark).toArrow()
            if name == "product_rules"
            else _to_arrow_table(name, tables.get(name, []))
        )
        pq.write_table(table, get_table_path(str(data_dir), name))
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (tuple(row) for row in df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reading(minute: float, v: float | None, **columns) -> dict:
    """Build a water level reading that follows all previously built readings in delivery order."""
    series_key = {
        "station_id": STATION_ID,
        "product": "water_level",
        "datum": "MLLW",
        "units": "metric",
    }
    return (
        series_key
        | {"reading_id": next(_ids), "t": at(minute), "v": v, "loaded_at": at(minute)}
        | columns
    )


def request(request_id: int = 1, **columns) -> dict:
    """Build a valid request for 90 days of water levels, which splits into three blocks."""
    defaults = {
        "begin_date": "20150101",
        "end_date": "20150401",
        "product": "water_level",
        "datum": "MLLW",
    }
    return (
        {"request_id": request_id, "station_id": STATION_ID, "submitted_at": START_TIME}
        | defaults
        | columns
    )


def checked(spark: SparkSession, *requests: dict) -> DataFrame:
    return validate_requests(
        make_df(spark, "data_requests", list(requests)),
        build_default_product_rules(spark),
    )


def attempt(block_no: int, *records: dict, **columns) -> dict:
    """Build the log row for a first attempt to fetch a block of request 1, with ``records`` in the response."""
    defaults = {
        "request_id": 1,
        "block_no": block_no,
        "attempt": 1,
        "fetched_at": START_TIME,
        "status": 200,
    }
    return defaults | {"body": json.dumps({"data": records})} | columns


def _make_response(body: str) -> dict:
    response_id = next(_ids)
    return {
        "response_id": response_id,
        "fetched_at": at(response_id),
        "status": 200,
        "body": body,
    }


def metadata(station_id: str = STATION_ID, **document) -> dict:
    """Build a successful metadata response that is newer than all previously built responses."""
    return _make_response(json.dumps({"stations": [document]})) | {
        "station_id": station_id,
        "units": "metric",
    }


def datums(
    units: str = "meters", control: str | None = None, **heights: float | None
) -> dict:
    entries = [{"name": name, "value": value} for name, value in heights.items()]
    return {"units": units, "ctrlStation": control, "datums": entries}


def documents(spark: SparkSession, *responses: dict) -> DataFrame:
    return get_latest_documents(make_df(spark, "metadata_responses", list(responses)))


def make_listing_response(*entries: dict, area_id: int = 1) -> dict:
    return _make_response(json.dumps({"stations": entries})) | {"area_id": area_id}


def envelope(content: str) -> str:
    return f'<soapenv:Envelope xmlns:soapenv="urn:example"><soapenv:Body>{content}</soapenv:Body></soapenv:Envelope>'


def inventory(*attributes: str, station_id: str = STATION_ID) -> dict:
    parameters_xml = "".join(f"<parameter {text}/>" for text in attributes)
    body = envelope(
        f"<DataInventory><station><metadata/>{parameters_xml}</station></DataInventory>"
    )
    return _make_response(body) | {"station_id": station_id}
