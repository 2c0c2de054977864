"""Column expressions shared by the operators: times, text, payloads, heights and geometry."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as the built-in functions do."""
    return F.col(value) if isinstance(value, str) else value
