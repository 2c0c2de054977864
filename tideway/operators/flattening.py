"""Records of unknown, nested shape as typed fields with dotted names, and as a table with a column for each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.nested import flatten_json_fields
from tideway.operators.field_types import replace_fields
from tideway.patterns.staging import evaluate_once

# The column type for a field whose values are all of one of these JSON types. Any other field is a variant.
_COLUMN_TYPES = {"number": "double", "boolean": "boolean", "text": "string"}


def flatten_records(records: DataFrame, json: str) -> DataFrame:
    """Replace the column ``json``, which holds an object as text, by ``fields``; see :func:`flat_fields`.

    There is no shuffle. Lists stay whole. A null record and an empty object have no fields.
    """
    return evaluate_once(records, fields=flatten_json_fields(json)).drop(json)


def to_field_rows(flattened: DataFrame) -> DataFrame:
    """One row per record and field, with its value in the column for its JSON type. Text stays text."""
    value_type = F.col("field.value_type")
    text = F.col("field.text")
    return flattened.withColumn("field", F.explode("fields")).select(
        *flattened.drop("fields").columns,
        F.col("field.name").alias("field_name"),
        value_type,
        F.when(value_type == "number", text.try_cast("double")).alias("num_value"),
        F.when(value_type == "boolean", text.try_cast("boolean")).alias("bool_value"),
        F.when(value_type == "text", text).alias("text_value"),
        F.when(value_type == "list", F.json_array_length(text)).alias("n_items"),
        F.when(value_type == "list", text).alias("list_json"),
    )


def to_field_columns(flattened: DataFrame) -> DataFrame:
    """One row per record and one typed column per field of any record. Finding those takes an extra pass.

    Lists, and fields whose type differs between records, are variants.
    """
    types = F.array_remove(F.collect_set("value_type"), "json_null")
    profile = flattened.select(F.inline("fields")).groupBy("name").agg(types).collect()
    by_name = evaluate_once(
        flattened, _by_name=F.map_from_arrays("fields.name", "fields")
    )
    by_name = by_name.drop("fields").withColumnRenamed("_by_name", "fields")
    return replace_fields(
        by_name,
        [
            (name, _cast_field(F.col("fields")[name], found))
            for name, found in sorted(profile)
        ],
    )


def _cast_field(field: Column, value_types: list[str]) -> Column:
    text = field["text"]
    if len(value_types) > 1 or "list" in value_types:
        return F.when(field["value_type"] == "text", text.cast("variant")).otherwise(
            F.try_parse_json(text)
        )
    return text.try_cast(_COLUMN_TYPES[value_types[0]]) if value_types else text
