"""End-to-end jobs. Each applies one operator to a full input table and reports on every row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    get,
    get_json_object,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from chronoshelf.llm import mixing, quality, secret_scans, sharding, warc
from chronoshelf.llm.decontamination import find_leaks
from chronoshelf.llm.jaccard_join import similar_documents
from chronoshelf.llm.katz import KatzModel
from chronoshelf.llm.line_dedup import dedupe_lines
from chronoshelf.llm.steps import materialize
from chronoshelf.llm.token_counts import Tokenizer, count_tokens
from chronoshelf.llm.words import text_or_empty, word_count
from chronoshelf.sources.inputs import load
from chronoshelf.workspace import Workspace

# Weights assigned to sources round-robin, and the number of shards in the output corpus.
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 16


def shard_size(text: str) -> Column:
    """Return the number of bytes a text occupies in a shard, including its separator."""
    return octet_length(text_or_empty(text)).cast("long") + 1


def mix_sources(
    spark: SparkSession, data_dir: str, *, max_rate: float = 3.0
) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    documents = load(spark, data_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    allocated = mixing.allocate_copies(sizes, weights, col("size"), max_rate=max_rate)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    return dedupe_lines(load(spark, data_dir, "documents").select("doc_id", "text"))


def detect_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items and report each one's highest-coverage item."""
    documents = load(spark, data_dir, "documents")
    n_tiles = size("tiles").alias("n_tiles")
    best_match = F.min(struct(-col("coverage"), "item_id", "coverage", n_tiles))
    leaks = (
        find_leaks(documents, load(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), best_match.alias("best"))
    )
    joined = documents.select("doc_id").join(leaks, "doc_id", "left")
    return joined.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        "best.coverage",
        "best.n_tiles",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary: str = "byte_bpe_50k.json",
    tokenizer_dir: str | None = None,
    cache: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    n_bytes = octet_length(text_or_empty("text")).cast("long").alias("n_bytes")
    documents = load(spark, data_dir, "documents").select("doc_id", n_bytes, "text")
    tokenizer = Tokenizer.load(vocabulary, tokenizer_dir)
    counts = count_tokens(
        documents, tokenizer, cache or Workspace(spark).folder("token_counts")
    )
    return counts.drop("text").withColumn("over_limit", col("n_tokens") > limit)


def katz_scores(spark: SparkSession, data_dir: str, *, order: int = 2) -> DataFrame:
    """Train a Katz backoff language model on six of seven folds and score all documents."""
    documents = load(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 7
    is_held_out = fold.eqNullSafe(2)
    model_dir = Workspace(spark).folder("model")
    model = KatzModel.train(documents.where(~is_held_out), model_dir, order=order)
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def warc_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarize each capture."""
    archive_dir = Workspace(spark).folder("archives")
    warc.write_archives(load(spark, data_dir, "pages"), archive_dir)
    page_id = get_json_object(col("payload").cast("string"), "$.page_id").cast("long")
    records = warc.read_records(spark, archive_dir).select(
        "type",
        "record_id",
        "concurrent_to",
        "refers_to",
        length("payload").cast("long").alias("bytes"),
        when(col("type") == "response", sha2("payload", 256)).alias("digest"),
        when(col("type") == "metadata", page_id).alias("page_id"),
    )
    resolved_response = coalesce("original.response", "response")
    return warc.resolve_revisits(warc.assemble_captures(records)).select(
        get("metadata.page_id", 0).alias("page_id"),
        resolved_response["bytes"].alias("payload_bytes"),
        resolved_response["digest"].alias("payload_digest"),
        col("response.type").alias("record_type"),
        get("original.metadata.page_id", 0).alias("refers_to"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """Find the spans of each document that look like credentials."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    scanned = secret_scans.scan_secrets(
        documents, ledger or Workspace(spark).folder("ledger")
    )
    base_kinds = [rule.kind for rule in secret_scans.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, *, shards: int = SHARDS
) -> DataFrame:
    """Assign documents to shards of roughly equal size in bytes."""
    documents = load(spark, data_dir, "documents").select(
        "doc_id",
        shard_size("text").alias("size"),
        crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
        xxhash64(text_or_empty("text")).alias("digest"),
    )
    return sharding.assign_shards(documents, shards, col("digest"), col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document using the quality rules and its source's failure rate."""
    documents = load(spark, data_dir, "documents").select("doc_id", "source", "text")
    evaluated = quality.apply_quality_rules(
        quality.add_quality_metrics(documents).drop("text"), col("source")
    )
    base_failed = arrays_overlap("failed_rules", lit(["too_short", "repetitive"]))
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return similar_documents(load(spark, data_dir, "documents"))
