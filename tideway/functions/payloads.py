"""Strict parsing of JSON response bodies.

``from_json`` returns partial results for a truncated body and cannot distinguish a missing key from a null value.
Both matter here, so each body is parsed once into a variant and values are extracted by path.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions import ColumnOrName, as_column
from tideway.patterns.staging import evaluate_once

PAYLOAD = "payload"

# The parser stops after the first value and ignores trailing text, so the body is wrapped in an array and
# followed by a random sentinel. The sentinel is the second element only if the body is exactly one JSON value.
_SENTINEL, _ROOT = uuid.uuid4().hex, "$[0]"

# Captures everything up to the next number outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'


def with_payload(responses: DataFrame) -> DataFrame:
    """Add a ``payload`` column with the parsed ``body``, null unless ``status`` is 200 and the whole body is valid JSON."""
    wrapped_body = F.concat(F.lit("["), F.col("body"), F.lit(f',"{_SENTINEL}"]'))
    parsed = evaluate_once(
        responses,
        _parsed=F.when(F.col("status") == 200, F.try_parse_json(wrapped_body)),
    )
    is_valid_json = F.try_variant_get("_parsed", "$[1]", "string") == _SENTINEL
    return evaluate_once(
        parsed, **{PAYLOAD: F.when(is_valid_json, F.col("_parsed"))}
    ).drop("_parsed")


def value_sql(path: str, data_type: str) -> str:
    """Return the SQL expression for :func:`value_at`, for selecting many values in one ``selectExpr``."""
    return f"try_variant_get({PAYLOAD}, '{_ROOT}{path}', '{data_type}')"


def value_at(path: str, data_type: str) -> Column:
    """Extract the payload value at a path like ``.error.message``. Parts that do not match ``data_type`` are null."""
    return F.expr(value_sql(path, data_type))


def keys_at(path: str) -> Column:
    """Return the keys of the object at ``path``, including those with null values, or null if it is not an object."""
    return F.map_keys(value_at(path, "map<string,struct<>>"))


def length_at(path: str) -> Column:
    """Return the length of the array at ``path``, or null if it is not an array."""
    return F.array_size(value_at(path, "array<struct<>>"))


def quote_numbers(json: ColumnOrName) -> Column:
    """Quote every number in a JSON string so that ``2.50`` is not read back as ``2.5``."""
    return F.regexp_replace(as_column(json), _NEXT_NUMBER_PATTERN, '$1"$2"')
