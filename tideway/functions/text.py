"""Parse numbers and flags from strings, and encode strings for URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideway.functions import ColumnOrName, as_column

# A cast alone is too lenient: it also accepts 1d, 1f, NaN and Infinity as numbers.
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?+\d{1,18}+ *+\z"


def is_number(text: ColumnOrName) -> Column:
    """Check whether the string is a decimal number. A sign, exponent and surrounding spaces are allowed."""
    return as_column(text).rlike(_NUMBER_PATTERN)


def is_integer(text: ColumnOrName) -> Column:
    """Check whether the string is an integer that is guaranteed to fit in a ``bigint``."""
    return as_column(text).rlike(_INTEGER_PATTERN)


def to_number(text: ColumnOrName) -> Column:
    """Cast the string to a double, or return null if it is not a decimal number."""
    return F.when(is_number(text), as_column(text).try_cast("double"))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def is_flagged(flags: ColumnOrName) -> Column:
    """Check whether any item in a comma-separated flag list is 1. Null input returns false."""
    return F.coalesce(as_column(flags).rlike(r"(?:\A|,) *1 *(?:,|\z)"), F.lit(False))


def form_encode(text: ColumnOrName) -> Column:
    """Form-encode a value, leaving only RFC 3986 unreserved characters unchanged."""
    encoded = F.url_encode(as_column(text))
    # The JVM's encoder follows an older rule, which keeps the asterisk and escapes the tilde.
    return F.replace(
        F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~")
    )
