"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def to_utf8_bytes(col_name: str) -> Column:
    """Convert a text column to UTF-8 bytes. Null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(null_to_empty(col_name)).cast("binary")


def document_key() -> Column:
    """Return a compact key for joining results back to their documents, even if ids are null or duplicated."""
    return F.struct(
        F.col("doc_id"), F.xxhash64(null_to_empty("text")).alias("text_hash")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
