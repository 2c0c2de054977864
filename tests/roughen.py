"""Write a corrupted copy of a dataset, injecting nulls, duplicates and missing fields where the tables allow them."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tideway.sources.tables import SCHEMAS, get_table_path

_RESPONSE_COLUMNS = ("status", "reason", "body")
_NULLABLE_COLUMNS = {
    "readings": ("bin_num", "datum", "v", "s", "d", "g", "f", "q"),
    "data_requests": (
        "station_id",
        "begin_date",
        "end_date",
        "product",
        "datum",
        "bin_num",
        "units",
        "time_zone",
    ),
    "search_boxes": ("lat_coords", "lon_coords", "first_date", "last_date"),
    "series_responses": (*_RESPONSE_COLUMNS, "retry_after", "elapsed_ms"),
    "metadata_responses": _RESPONSE_COLUMNS,
    "inventory_responses": _RESPONSE_COLUMNS,
    "catalog_responses": _RESPONSE_COLUMNS,
}
_TABLES_ALLOWING_DUPLICATES = ("readings", "series_responses")
_CORRUPTION_RATE = 0.02


def _corrupt_json(value, rng: random.Random):
    """Randomly drop keys, set values to null, and replace objects with empty lists."""
    if isinstance(value, list):
        return [_corrupt_json(element, rng) for element in value]
    if not isinstance(value, dict):
        return value
    corrupted = {}
    for key, child in value.items():
        if rng.random() >= 2 * _CORRUPTION_RATE:
            corrupted[key] = _corrupt_json(child, rng)
        elif rng.random() < 0.6:
            corrupted[key] = rng.choice([None, []]) if isinstance(child, dict) else None
    return corrupted


def _corrupt_row(
    row: dict, nullable_columns: tuple[str, ...], rng: random.Random
) -> dict:
    try:
        row["body"] = json.dumps(
            _corrupt_json(json.loads(row["body"]), rng), indent=rng.choice([None, 1])
        )
    except (KeyError, TypeError, ValueError):
        pass
    return row | {
        column: None for column in nullable_columns if rng.random() < _CORRUPTION_RATE
    }


def write_corrupted_dataset(source_dir: str, target_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    for table_name in SCHEMAS:
        table = pq.read_table(get_table_path(source_dir, table_name))
        # Rows with the same ID must stay identical, so deduplicate before corrupting and add duplicates afterwards.
        distinct_rows = {repr(row): row for row in table.to_pylist()}
        rows = [
            _corrupt_row(row, _NULLABLE_COLUMNS.get(table_name, ()), rng)
            for row in distinct_rows.values()
        ]
        if table_name in _TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            get_table_path(str(target_dir), table_name),
        )
    return str(target_dir)
