"""Read input tables, each stored as a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from chronoshelf.schemas import INPUT_SCHEMAS


def get_input_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, using its declared schema if it has one."""
    reader = (
        spark.read.schema(INPUT_SCHEMAS[table])
        if table in INPUT_SCHEMAS
        else spark.read
    )
    return reader.parquet(get_input_path(data_dir, table))
