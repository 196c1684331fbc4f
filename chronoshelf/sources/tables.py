"""Typed, unpartitioned Parquet tables in Spark's catalog, addressed by name."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chronoshelf.operators import conform
from chronoshelf.sources.hadoop import Folder

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*){0,2}", re.ASCII)


def validate_table_name(name: str) -> str:
    """Require a plain dotted identifier, since table names are interpolated into SQL."""
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"Not a table name: {name!r}")
    return name


def create(
    spark: SparkSession,
    name: str,
    schema_ddl: str,
    *,
    if_absent: bool = False,
    location: str | None = None,
) -> None:
    """Create a table from column definitions, which may have `VARCHAR` lengths and `DEFAULT`s.

    Fails if the table exists, unless `if_absent` is set, which leaves it unchanged regardless of
    its schema. `location` creates an external table over existing Parquet files.
    """
    statement = "CREATE TABLE IF NOT EXISTS" if if_absent else "CREATE TABLE"
    statement += f" {validate_table_name(name)} ({schema_ddl}) USING parquet"
    if location is None:
        spark.sql(statement)
    else:
        # The catalog would resolve a relative path against the database location.
        spark.sql(f"{statement} LOCATION ?", args=[Folder(spark, location).path])


def scan(spark: SparkSession, name: str, among: str | None = None) -> DataFrame:
    """Read a catalog table, or one logical table from the shared view named by `among`.

    A shared view has a `table_name` column, and the view `<among>_tables` lists its tables.
    """
    if among is None:
        return spark.table(validate_table_name(name))
    matches_name = col("table_name") == name.lower()
    if scan(spark, f"{among}_tables").where(matches_name).isEmpty():
        raise LookupError(f"There is no table {name} among {among}")
    return scan(spark, among).where(matches_name).drop("table_name")


def append(name: str, rows: DataFrame) -> None:
    """Append rows by column position. A value that is too long fails the whole write."""
    rows.write.insertInto(validate_table_name(name))


def cast_and_append(name: str, rows: DataFrame, schema_ddl: str) -> None:
    """Cast strings to the `schema_ddl` types and append. Any invalid row fails the whole write."""
    append(name, conform.conform_or_raise(rows, schema_ddl))


def insert(name: str, rows: DataFrame) -> None:
    """Append rows by column name. Omitted columns get their defaults; explicit nulls stay null."""
    rows.sparkSession.sql(
        f"INSERT INTO {validate_table_name(name)} BY NAME TABLE {{rows}}", rows=rows
    )


def insert_values(spark: SparkSession, name: str, *values: object) -> None:
    """Insert a single row using bound parameters."""
    placeholders = ", ".join("?" * len(values))
    spark.sql(
        f"INSERT INTO {validate_table_name(name)} VALUES ({placeholders})",
        args=list(values),
    )


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the table's default location within its database."""
    database, _, table = validate_table_name(name).lower().rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{unquote(database_uri)}/{table}"


def replace(name: str, rows: DataFrame) -> DataFrame:
    """Overwrite the table with `rows`, creating it if needed, and return it as a DataFrame.

    `rows` may be derived from the table itself. They are written to a new folder, then a single
    catalog update switches the table location atomically. The old folder is not deleted.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(validate_table_name(name)):
        rows.write.saveAsTable(name, format="parquet")
        return scan(spark, name)
    staging_table = f"{name}_{uuid.uuid4().hex}"
    folder = Folder(spark, get_table_location(spark, staging_table))
    folder.create()
    spark.sql(
        f"CREATE TABLE {staging_table} LIKE {name} LOCATION ?", args=[folder.path]
    )
    try:
        append(staging_table, rows)
        spark.sql(f"ALTER TABLE {name} SET LOCATION ?", args=[folder.path])
    finally:
        spark.sql(f"DROP TABLE {staging_table}")
    return scan(spark, name)
