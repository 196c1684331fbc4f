"""Parse incoming CSV files and validate each record against a schema.

Spark's CSV parser is lossy: it assumes one line ending style per file, rewrites line breaks inside
quotes and drops some control characters. Files are therefore split into records and fields with
regular expressions, which also provides each record's position.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegerType, StructType

from chronoshelf.functions.coercion import to_int
from chronoshelf.functions.keys import holds
from chronoshelf.operators.skew import repartition_across_cores
from chronoshelf.sources import files, quarantines
from chronoshelf.workspace import materialize

PATTERN = "*.csv"
BAD_RECORD_SCHEMA = "path STRING, record_no BIGINT, problem STRING, raw STRING"

_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?[^,\n]*+"
_PARTIAL_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN}?)?[^,\n]*+"
_RECORD_PATTERN_TEMPLATE = r"(?!\r?\n|\Z){field}(?:,{field})*+"


def _parse_fields(record: Column) -> Column:
    """Split a record into an array of unquoted field strings."""

    def unquote(field: Column) -> Column:
        stripped = regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "$1")
        return when(
            field.startswith('"'), regexp_replace(stripped, '""', '"')
        ).otherwise(field)

    terminated = concat(regexp_replace(record, r"\r\z", ""), lit(","))
    return transform(
        regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),"), 1), unquote
    )


def _cast_field(raw_value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegerType):
        return to_int(raw_value)
    return nullif(raw_value, lit("")).try_cast(data_type)


def check(files_df: DataFrame, schema_ddl: str) -> DataFrame:
    """Parse UTF-8 files (`path`, optional `content`) and validate records against `schema_ddl`.

    `record_no` indexes a file's non-empty records, with the header at 0. Empty fields become
    null. Invalid records have `problem` and `raw` populated. A file whose header does not exactly
    match the schema's column names yields a single invalid record and nothing else.
    """
    schema = StructType.fromDDL(schema_ddl)
    column_names = schema.names
    raw_values = {name: get("fields", index) for index, name in enumerate(column_names)}
    has_valid_header = holds(_parse_fields(col("first")) == lit(column_names))

    error_reason = when(~col("headed"), "wrong header")
    error_reason = error_reason.when(
        size("fields") != len(column_names), "wrong number of fields"
    )
    for name in column_names:
        error_reason = error_reason.when(
            col(name).isNull() & (raw_values[name] != ""), f"bad {name}"
        )

    records_to_parse = when(col("headed"), col("records")).otherwise(array("first"))
    records_df = (
        files.cut(
            files_df,
            _RECORD_PATTERN_TEMPLATE.format(field=_FIELD_PATTERN),
            _RECORD_PATTERN_TEMPLATE.format(field=_PARTIAL_FIELD_PATTERN),
        )
        .withColumn("headed", has_valid_header)
        .select(
            "path",
            "headed",
            "records_before",
            posexplode(records_to_parse).alias("place", "raw"),
        )
        .select(
            "path", "headed", expr("records_before + place").alias("record_no"), "raw"
        )
        .where((col("record_no") > 0) == col("headed"))
    )
    # Only record splitting runs per file; repartition to validate large files in parallel.
    return (
        repartition_across_cores(records_df, "path", "record_no")
        .withColumn("fields", _parse_fields(col("raw")))
        .withColumns(
            {f.name: _cast_field(raw_values[f.name], f.dataType) for f in schema}
        )
        .withColumn("problem", error_reason)
        .withColumn("raw", when(col("problem").isNotNull(), col("raw")))
        .select("path", "record_no", *column_names, "problem", "raw")
    )


def good(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(col("problem").isNull()).drop("problem", "raw")


def bad(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(col("problem").isNotNull()).select(
        "path", "record_no", "problem", "raw"
    )


def read(
    spark: SparkSession,
    input_dir: str,
    schema_ddl: str,
    quarantine: str,
    batch_id: str | None = None,
) -> DataFrame:
    """Return valid CSV records from `input_dir`; idempotently add invalid ones to `quarantine`."""
    validated_df = materialize(
        check(files.list_files(spark, input_dir, PATTERN), schema_ddl)
    )
    quarantines.add(bad(validated_df), quarantine, batch_id)
    return good(validated_df)
