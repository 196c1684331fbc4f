"""Type coercion that follows SQL database rules for `int` and `varchar(n)` columns.

Spark's casts differ: they truncate fractions, ignore tabs around numbers and enforce no length.
These expressions never raise; invalid values become null or are flagged.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, rtrim, substring, when

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
SCIENTIFIC_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,3})? *\z"


def to_int(text: Column, pattern: str = INTEGER_PATTERN) -> Column:
    """Parse text matching `pattern` as a 32-bit int, rounding half away from zero, else null."""
    number = text if pattern == INTEGER_PATTERN else text.try_cast("decimal(10,0)")
    return when(text.rlike(pattern), number.try_cast("int"))


def is_too_long(text: Column, max_length: int) -> Column:
    """Check whether text exceeds `max_length`, ignoring trailing spaces. False for null."""
    return coalesce(length(rtrim(text)) > max_length, lit(False))


def to_varchar(text: Column, max_length: int) -> Column:
    """Trim trailing spaces beyond `max_length`, or return null if the text is still too long."""
    return when(~is_too_long(text, max_length), substring(text, 1, max_length))
