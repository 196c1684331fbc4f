"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the directory of input tables. It
returns only the document `COLUMNS`, dropping any others, and the last stage adds `shard` and
`slot`. An empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from chronoshelf.llm import mixing, quality
from chronoshelf.llm.decontamination import decontaminate
from chronoshelf.llm.jaccard_join import drop_near_duplicates
from chronoshelf.llm.jobs import SHARDS, SOURCE_WEIGHTS, shard_size
from chronoshelf.llm.sharding import assign_shards
from chronoshelf.llm.steps import materialize_persistent
from chronoshelf.llm.words import text_or_empty, word_count
from chronoshelf.sources.inputs import load
from chronoshelf.workspace import removing_steps

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality sources and documents failing a quality rule, such as null or empty ones."""
    flagged_docs = quality.apply_quality_rules(
        quality.add_quality_metrics(docs.select(COLUMNS)), col("source")
    )
    return flagged_docs.where("kept").select(COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest ID) per near-duplicate group. Rows with no words or no ID are kept."""
    return drop_near_duplicates(docs.select(COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose own text covers at least half of a benchmark item. Null texts are kept."""
    return decontaminate(docs.select(COLUMNS), load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its weighted share of all words."""
    docs = docs.select(COLUMNS)
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.repeat(
        mixing.allocate_copies(docs, weights, word_count("text"))
    ).select(COLUMNS)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row a unique slot in a shard, including duplicates and null texts."""
    shard_key = xxhash64(text_or_empty("text"))
    return assign_shards(docs.select(COLUMNS), SHARDS, shard_key, shard_size("text"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with removing_steps():
            docs = materialize_persistent(stage(spark, docs, sf_dir))
    return docs
