"""Flatten JSON objects with an unknown schema into fields with dotted names, within each row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideway.functions import ColumnOrName, as_column

_FIELDS_SCHEMA = (
    "array<struct<name: string, is_nested: boolean, value_type: string, text: string>>"
)

# Maps the first character of a JSON value to its type. All other values are numbers.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "list",
    '"': "text",
    "t": "boolean",
    "f": "boolean",
    "n": "json_null",
}


def flatten_json_fields(json: ColumnOrName) -> Column:
    """Flatten nested JSON objects of any depth into an array of leaf fields. JSON arrays are not expanded.

    Each field has a dotted ``name``, a ``value_type`` and a ``text`` value, which is JSON for arrays. If two
    paths produce the same name, nested fields take precedence over top-level ones, then the last one wins.
    """
    json = as_column(json)
    root = F.array(F.struct(F.lit(None), F.lit(False), F.lit("object"), json)).cast(
        _FIELDS_SCHEMA
    )
    # Every nested object starts with a colon and a brace, so their count is an upper bound on the depth.
    iterations = F.sequence(F.lit(0), F.regexp_count(json, F.lit(r":\s*\{")))
    return F.aggregate(
        iterations,
        root,
        lambda fields, _: _expand_objects(fields),
        _deduplicate_by_name,
    )


def flat_map(json: ColumnOrName) -> Column:
    """Return the output of :func:`flatten_json_fields` as a map from ``name`` to ``text``."""
    return F.map_from_entries(
        F.transform(
            flatten_json_fields(json),
            lambda field: F.struct(field["name"], field["text"]),
        )
    )


def _is_object(field: Column) -> Column:
    return field["value_type"] == "object"


def _expand_objects(fields: Column) -> Column:
    """Replace each object with its members, preserving document order."""
    expanded = F.transform(
        fields,
        lambda field: F.when(_is_object(field), _parse_members(field)).otherwise(
            F.array(field)
        ),
    )
    return F.when(F.exists(fields, _is_object), F.flatten(expanded)).otherwise(fields)


def _parse_members(parent: Column) -> Column:
    """Parse an object's direct members into fields.

    The object is parsed twice: only variants distinguish the string ``"1"`` from the number ``1``, and only
    strings preserve the order of nested keys.
    """
    string_map, variant_map = (
        F.from_json(parent["text"], f"map<string,{data_type}>")
        for data_type in ("string", "variant")
    )
    type_lookup = F.create_map(
        *(F.lit(item) for pair in _TYPE_BY_FIRST_CHAR.items() for item in pair)
    )

    def build_field(entry: Column, value: Column) -> Column:
        value_type = F.coalesce(
            type_lookup[F.left(F.coalesce(F.to_json(value), F.lit("null")), F.lit(1))],
            F.lit("number"),
        )
        name = F.concat_ws(".", parent["name"], entry["key"])
        return F.struct(name, parent["name"].isNotNull(), value_type, entry["value"])

    members = F.zip_with(
        F.map_entries(string_map), F.map_values(variant_map), build_field
    ).cast(_FIELDS_SCHEMA)
    return F.coalesce(members, F.array().cast(_FIELDS_SCHEMA))


def _deduplicate_by_name(fields: Column) -> Column:
    def filter_and_reverse(is_nested: bool) -> Column:
        return F.reverse(
            F.filter(fields, lambda field: field["is_nested"] == is_nested)
        )

    def keep_first_per_name(ranked: Column) -> Column:
        return F.filter(
            ranked,
            lambda field, index: F.array_position(ranked["name"], field["name"])
            == index + 1,
        )

    has_duplicates = F.size(F.array_distinct(fields["name"])) < F.size(fields)
    deduplicated = F.transform(
        F.array(F.concat(filter_and_reverse(True), filter_and_reverse(False))),
        keep_first_per_name,
    )[0]
    return F.when(has_duplicates, deduplicated).otherwise(fields)
