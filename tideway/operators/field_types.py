"""Type inference and casting for dynamic record fields. A field is numeric only if all its values are numeric."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tideway.functions.text import is_integer, is_number, null_if_empty, to_number
from tideway.operators.records import dedup_first, explode_fields
from tideway.patterns.lookup import Lookup
from tideway.patterns.ordered import top_n_per_key
from tideway.patterns.staging import checkpoint, evaluate_once

# Variant column holding the typed values of all fields that do not get their own column.
OTHER_FIELDS = "other_fields"
_FIELD_TYPES = ("bigint", "double", "string")


def _is_text() -> Column:
    return (F.col("field_value") != "") & ~is_number("field_value")


def to_typed_field_rows(records: DataFrame) -> DataFrame:
    """Convert records to long format, with one row per request, timestamp and field.

    A field populates ``num_value`` if all its values in that request are numeric, including those in dropped
    and duplicate records, and ``text_value`` otherwise. Empty values leave both columns null.
    """
    field_values = explode_fields(records)
    text_fields = (
        field_values.filter(_is_text()).select("request_id", "field_name").distinct()
    )
    lookup = Lookup(
        text_fields.withColumn("is_text", F.lit(True)), "request_id", "field_name"
    )
    value = null_if_empty("field_value")
    return lookup.join(
        explode_fields(dedup_first(records)),
        "left",
        spread_by="t",
        skewed_like=field_values,
    ).select(
        "request_id",
        "t",
        "field_name",
        "station_id",
        "product",
        "block_no",
        "pos",
        F.when(F.isnull("is_text"), value.try_cast("double")).alias("num_value"),
        F.when(F.col("is_text"), value).alias("text_value"),
    )


def infer_field_types(records: DataFrame, *keys: str) -> DataFrame:
    """Return one row per ``keys`` and field, with value counts and the narrowest type that fits all values."""
    n_values = F.col("n_values")
    n_empty = F.col("n_empty")
    field_type = (
        F.when(F.col("n_text") > 0, "string")
        .when(
            (n_empty < n_values) & (n_empty + F.col("n_integers") == n_values), "bigint"
        )
        .otherwise("double")
    )
    return (
        explode_fields(records)
        .groupBy(*keys, "field_name")
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(null_if_empty("field_value").isNull()).alias("n_empty"),
            F.count_if(_is_text()).alias("n_text"),
            F.count_if(is_integer("field_value")).alias("n_integers"),
        )
        .withColumn("field_type", field_type)
        .drop("n_integers")
    )


def coerce_numeric(
    records: DataFrame,
    schema: Mapping[str, str] | None = None,
    max_columns: int | None = None,
) -> DataFrame:
    """Expand ``fields`` into typed columns for a single product's records. Type inference takes an extra pass.

    Columns are limited by ``schema`` (field name to type) if given, or else to the ``max_columns`` most frequent
    fields. The remaining fields are cast to their inferred types and stored in the ``other_fields`` variant.
    Spark column names are case-insensitive, so name collisions are resolved by appending underscores.
    """
    field_types = checkpoint(infer_field_types(records))
    column_types = (
        schema
        if schema is not None
        else _to_type_map(_collect_field_profiles(field_types, [], max_columns))
    )
    return _apply_schema(
        records,
        column_types,
        None if schema is None and max_columns is None else field_types,
    )


def build_typed_tables(
    records: DataFrame,
    field_types: DataFrame,
    declared_schemas: Mapping[str, Mapping[str, str]],
    max_columns: int | None = None,
) -> dict[str, DataFrame]:
    """Build a typed table for each product in ``field_types``, as in :func:`coerce_numeric`.

    Uses the product's schema from ``declared_schemas``, falling back to the inferred types.
    """
    profiles = _collect_field_profiles(
        field_types.filter(~F.col("product").isin(*declared_schemas)),
        ["product"],
        max_columns,
    )
    tables = {}
    for (product,) in field_types.select("product").distinct().collect():
        product_filter = F.col("product") == product
        is_limited = product in declared_schemas or max_columns is not None
        schema = declared_schemas.get(
            product,
            _to_type_map(profile for profile in profiles if profile.product == product),
        )
        tables[product] = _apply_schema(
            records.filter(product_filter),
            schema,
            field_types.filter(product_filter) if is_limited else None,
        )
    return tables


def coerce_by_product(
    records: DataFrame,
    max_columns: int | None = None,
    judged_by: DataFrame | None = None,
) -> DataFrame:
    """Expand ``fields`` as in :func:`coerce_numeric`, applying type inference and ``max_columns`` per ``product``.

    A field with both numeric and text values gets two columns: ``<name>`` holds all numeric values, and
    ``<name>_text`` holds the raw values, only for products that have a non-numeric value in that field.
    Pass ``judged_by`` to infer types from a superset of the records, such as the input before deduplication.
    """
    field_types = checkpoint(
        infer_field_types(records if judged_by is None else judged_by, "product")
    )
    profiles = _collect_field_profiles(field_types, ["product"], max_columns)
    if max_columns is not None:
        is_selected = F.col("field_name").isin(
            [profile.field_name for profile in profiles]
        )
        profiles = field_types.filter(is_selected).collect()
        records = _with_other_fields(
            records, field_types.filter(~is_selected), "product"
        )
    profiles_by_field: dict[str, list[Row]] = defaultdict(list)
    for profile in profiles:
        profiles_by_field[profile.field_name].append(profile)

    columns, text_columns = [], []
    for name, field_profiles in sorted(profiles_by_field.items()):
        value = null_if_empty(F.col("fields")[name])
        types = {profile.field_type for profile in field_profiles}
        if "string" not in types:
            columns.append(
                (name, value.try_cast("bigint" if types == {"bigint"} else "double"))
            )
        elif all(
            profile.n_text + profile.n_empty == profile.n_values
            for profile in field_profiles
        ):
            columns.append((name, value))
        else:
            text_products = [
                profile.product
                for profile in field_profiles
                if profile.field_type == "string"
            ]
            columns.append((name, to_number(value)))
            text_columns.append(
                (f"{name}_text", F.when(F.col("product").isin(text_products), value))
            )
    return replace_fields(records, [*columns, *text_columns])


def replace_fields(
    records: DataFrame, columns: Iterable[tuple[str, Column]]
) -> DataFrame:
    """Replace ``fields`` with the named ``columns``, appending underscores to resolve name collisions."""
    selected: list[str | Column] = [
        name for name in records.columns if name not in ("fields", OTHER_FIELDS)
    ]
    used_names = {name.lower() for name in (*selected, OTHER_FIELDS)}
    for name, column in columns:
        name = name or "_"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        selected.append(column.alias(name))
    return records.select(*selected, *({OTHER_FIELDS} & set(records.columns)))


def _collect_field_profiles(
    field_types: DataFrame, keys: list[str], max_columns: int | None
) -> list[Row]:
    """Collect profiles to the driver for only the fields that become columns in the output schema."""
    if max_columns is None:
        return field_types.collect()
    return top_n_per_key(
        field_types, keys, [F.desc("n_values"), "field_name"], max_columns
    ).collect()


def _to_type_map(profiles: Iterable[Row]) -> dict[str, str]:
    return dict(
        sorted((profile.field_name, profile.field_type) for profile in profiles)
    )


def _apply_schema(
    records: DataFrame, schema: Mapping[str, str], other_types: DataFrame | None
) -> DataFrame:
    if other_types is not None:
        records = _with_other_fields(
            records, other_types.filter(~F.col("field_name").isin(*schema))
        )
    columns = (
        (name, null_if_empty(F.col("fields")[name]).try_cast(field_type))
        for name, field_type in schema.items()
    )
    return replace_fields(records, columns)


def _with_other_fields(
    records: DataFrame, field_types: DataFrame, *keys: str
) -> DataFrame:
    """Add an ``other_fields`` variant containing the fields listed in ``field_types``.

    The number of fields is unbounded, so their types are joined instead of collected: first to each distinct
    list of field names, then back to the records. This avoids exploding the records themselves.
    """
    field_names = F.map_keys("fields").alias("names")
    with_shape_hash = records.withColumn(
        "_shape", F.sha2(F.to_json(F.struct(*keys, field_names)), 256)
    )
    shapes = with_shape_hash.select("_shape", *keys, field_names).distinct()
    shape_fields = shapes.select(
        "_shape", *keys, F.posexplode("names").alias("place", "field_name")
    )
    typed_fields = Lookup(field_types, *keys, "field_name").join(
        shape_fields, spread_by="_shape"
    )
    cast_plans = typed_fields.groupBy("_shape").agg(
        F.collect_list(F.struct("field_name", "place", "field_type")).alias("_plan")
    )

    def to_map_entry(field: Column) -> Column:
        text = F.col("_values")[field["place"]]
        field_type = field["field_type"]
        casts = (
            F.when(field_type == dtype, text.try_cast(dtype).cast("variant"))
            for dtype in _FIELD_TYPES
        )
        return F.struct(field["field_name"], F.when(text != "", F.coalesce(*casts)))

    with_plans = Lookup(cast_plans, "_shape").join(
        with_shape_hash, "left", spread_by=()
    )
    other_fields = F.to_variant_object(
        F.map_from_entries(F.transform("_plan", to_map_entry))
    )
    with_values = evaluate_once(with_plans, _values=F.map_values("fields"))
    return with_values.withColumn(OTHER_FIELDS, other_fields).drop(
        "_shape", "_plan", "_values"
    )
