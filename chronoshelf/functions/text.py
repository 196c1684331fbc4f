"""Column expressions for comparing manually entered names."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    left,
    lower,
    regexp_replace,
    substr,
    trim,
)

# Space, tab, line feed, carriage return and no-break space.
_WHITESPACE_PATTERN = r"[ \t\n\r\xA0]+"


def normalize_text(text: Column) -> Column:
    """Normalize text to Unicode NFC, lowercase it, and collapse and trim whitespace.

    Spark has no NFC function, so that step runs as a Python Arrow UDF. Apply this to distinct
    values rather than to every row.
    """

    @arrow_udf("string")
    def to_nfc(texts: pa.Array) -> pa.Array:
        values = [
            value and unicodedata.normalize("NFC", value) for value in texts.to_pylist()
        ]
        return pa.array(values, pa.string())

    return trim(regexp_replace(lower(to_nfc(text)), _WHITESPACE_PATTERN, " "))


def remove_char_at(text: Column, position: Column) -> Column:
    """Remove the code point at the 1-based `position`. Position 0 removes nothing."""
    return concat(left(text, position - 1), substr(text, position + 1))
