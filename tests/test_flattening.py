"""Test nested record flattening against a recursive reference implementation."""

import json
import random
from collections.abc import Iterator

from tests.builders import (
    attempt,
    write_input_tables,
    make_df,
    metadata,
    request,
    collect_sorted_rows,
)
from tideway.operators.flattening import to_field_rows, flatten_records
from tideway.plans import downloads, stations

JSON_TYPE_NAMES = {
    int: "number",
    float: "number",
    str: "text",
    bool: "boolean",
    list: "list",
    type(None): "json_null",
}


def iter_leaves(value: object, *path: str) -> Iterator[tuple[tuple[str, ...], object]]:
    if not isinstance(value, dict):
        yield path, value
        return
    for key, child in value.items():
        yield from iter_leaves(child, *path, key)


def reference_flatten(records: dict) -> dict:
    """Flatten records to dotted field names. On collision, prefer nested fields, then the last occurrence."""
    return {
        (key, ".".join(path)): (JSON_TYPE_NAMES[type(value)], value)
        for key, record in records.items()
        for path, value in sorted(
            iter_leaves(record), key=lambda leaf: len(leaf[0]) > 1
        )
    }


def fields_to_dict(fields_df) -> dict:
    result = {}
    for (
        key,
        name,
        value_type,
        num_value,
        bool_value,
        text_value,
        n_items,
        items,
    ) in fields_df.collect():
        items = items and json.loads(items)
        non_null_values = [
            value
            for value in (num_value, bool_value, text_value, items)
            if value is not None
        ]
        assert (key, name) not in result and len(non_null_values) == (
            value_type != "json_null"
        )
        assert n_items == (None if items is None else len(items))
        result[key, name] = value_type, (non_null_values or [None])[0]
    return result


def test_flattening_random_records_matches_reference(spark):
    rng = random.Random(5)
    keys = ["a", "A", "b", "a.b", "b.a", "a.b.a", "", "é `x`"]
    values = [
        1,
        -2.5e-7,
        "1",
        "",
        ' x\n"é',
        "{}",
        '{"a": {',
        "[1]",
        "null",
        True,
        False,
        None,
        [],
        [{"b": 1}, None],
    ]

    def generate_record(depth: int) -> dict:
        sampled_keys = rng.sample(keys, rng.randint(0, 5))
        return {
            key: (
                generate_record(depth - 1)
                if depth and rng.random() < 0.5
                else rng.choice(values)
            )
            for key in sampled_keys
        }

    records = {i: generate_record(3) for i in range(300)}
    records[300] = json.loads('{"deep": ' * 60 + "1" + "}" * 60)
    rows = [
        {"key": key, "json": json.dumps(value, indent=key % 2 or None)}
        for key, value in records.items()
    ]
    fields_df = to_field_rows(
        flatten_records(
            make_df(spark, "key int, json string", [*rows, {"key": -1}]), "json"
        )
    )
    assert fields_to_dict(fields_df) == reference_flatten(records)
    plan = fields_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_output_table_has_one_typed_column_per_flattened_field(spark, tmp_path, output):
    first_response = metadata(
        "1",
        details={"zone": -8, "id": "7"},
        tidal=True,
        mixed="2",
        bins=[1],
        blank=None,
    )
    second_response = metadata("2", details={"zone": None}, mixed=3, Tidal="case")
    input_dir = write_input_tables(
        spark, tmp_path, metadata_responses=[first_response, second_response]
    )
    stations.flatten_nested_records(spark, input_dir, output.folder)
    flattened_df = spark.read.parquet(output.path("flat_documents"))
    assert dict(flattened_df.dtypes) == {
        **{
            "station_id": "string",
            "Tidal": "string",
            "bins": "variant",
            "blank": "string",
        },
        **{
            "details.id": "string",
            "details.zone": "double",
            "mixed": "variant",
            "tidal_": "boolean",
        },
    }
    projected_df = flattened_df.selectExpr(
        "station_id", "`details.zone`", "tidal_", "to_json(mixed)", "to_json(bins)"
    )
    assert collect_sorted_rows(projected_df) == [
        ("1", -8.0, True, '"2"', "[1]"),
        ("2", None, None, "3", None),
    ]


def test_nested_series_records_flatten_to_typed_dotted_fields(spark, tmp_path):
    nested_record = {
        "t": "2015-01-15 00:00",
        "wind": {"speed": "4.50", "gust": {"peak": 7}},
        "f": "0,0",
    }
    input_dir = write_input_tables(
        spark,
        tmp_path,
        data_requests=[request()],
        series_responses=[attempt(0, nested_record)],
    )
    wide_df = downloads.coerce_numeric(spark, input_dir)
    assert collect_sorted_rows(wide_df, "`wind.speed`", "`wind.gust.peak`", "f") == [
        (4.5, 7, "0,0")
    ]
    fields_df = downloads.flatten_observations(spark, input_dir).drop("block_no", "pos")
    assert fields_to_dict(fields_df) == reference_flatten({1: nested_record})
