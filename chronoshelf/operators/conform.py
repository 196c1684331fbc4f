"""Validate and cast string columns against a table's schema before writing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, trim, when
from pyspark.sql.types import DataType, IntegerType, StructType, VarcharType

from chronoshelf.functions.coercion import (
    DECIMAL_PATTERN,
    is_too_long,
    to_int,
    to_varchar,
)


class ConformanceError(ValueError):
    """Raised when rows do not conform to the target schema."""


def _cast_column(text: Column, data_type: DataType) -> tuple[Column, Column]:
    """Return the cast value and its error code. At most one of them is non-null."""
    if isinstance(data_type, VarcharType):
        max_length = data_type.length
        return to_varchar(text, max_length), when(
            is_too_long(text, max_length), "too_long"
        )
    if isinstance(data_type, IntegerType):
        value = to_int(text, DECIMAL_PATTERN)
        error = when(text.rlike(DECIMAL_PATTERN), "out_of_range").otherwise(
            "not_a_number"
        )
    else:
        value = text.try_cast(data_type)
        error = lit("wrong_type")
    return value, when(value.isNull() & (trim(text) != ""), error)


def conform(rows: DataFrame, schema_ddl: str) -> DataFrame:
    """Cast the columns listed in `schema_ddl`, e.g. `id INT, val VARCHAR(10)`.

    Adds a `<column>_error` column for each, which is null if the value is valid. Blank strings
    become null for all non-string types. Other columns pass through unchanged.
    """
    fields = StructType.fromDDL(schema_ddl).fields
    results = {
        f.name: _cast_column(col(f.name).cast("string"), f.dataType) for f in fields
    }
    values = {name: value for name, (value, _) in results.items()}
    errors = {f"{name}_error": error for name, (_, error) in results.items()}
    return rows.withColumns(values | errors)


def split(rows: DataFrame, schema_ddl: str) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows, cast to the schema, and invalid rows with raw values and errors."""
    error_cols = [f"{name}_error" for name in StructType.fromDDL(schema_ddl).names]
    conformed = conform(rows.withColumn("_original", struct(*rows.columns)), schema_ddl)
    is_valid = coalesce(*error_cols).isNull()
    valid_rows = conformed.where(is_valid).select(rows.columns)
    return valid_rows, conformed.where(~is_valid).select("_original.*", *error_cols)


def conform_or_raise(rows: DataFrame, schema_ddl: str) -> DataFrame:
    """Cast rows to the schema, raising `ConformanceError` if any row is invalid."""
    valid_rows, invalid_rows = split(rows, schema_ddl)
    example = invalid_rows.first()
    if example is not None:
        raise ConformanceError(
            f"{invalid_rows.count()} rows do not fit ({schema_ddl}), such as {example}"
        )
    return valid_rows
