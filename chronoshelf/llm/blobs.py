"""Content-addressed text helpers for results that are computed once per text and cached."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import sha2, unhex

from chronoshelf.operators.skew import prefilter_by_keys
from chronoshelf.sources.hadoop import Folder


def content_hash(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes."""
    return unhex(sha2(text, 256))


def fetch_texts(docs: DataFrame, text: Column, blobs: DataFrame) -> DataFrame:
    """Join the matching `text` onto each row of `blobs`, which must be unique on `blob`.

    Texts are deduplicated before the shuffle, and also prefiltered by key when `blobs` is small.
    """
    texts = docs.select(content_hash(text).alias("blob"), text.alias("text"))
    return (
        prefilter_by_keys(texts, blobs, ["blob"])
        .dropDuplicates(["blob"])
        .join(blobs, "blob")
    )


def read_parquet_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read an append-only Parquet folder, creating it if it does not exist."""
    Folder(spark, folder).create()
    return spark.read.schema(schema).parquet(folder)
