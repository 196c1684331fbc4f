"""Remove exact and near-duplicate lines from a corpus, keeping the first occurrence.

MinHash signatures are computed over the character shingles of each distinct line, and lines with a
matching signature band share an LSH bucket. Candidate pairs are verified by exact Jaccard
similarity and merged into connected components. Only the first line of each component is kept.

The components are the same as if every pair in every bucket were verified, but those pairs are not
enumerated. Each line is first compared with its bucket's most frequent line (the pivot), which
resolves most buckets. In the rest, only lines still in different components are compared, and large
buckets are processed without materializing their pairs (`crowded_buckets`). Shingle bitmaps filter
out most dissimilar candidates before their shingle sets are built, with no false negatives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from chronoshelf.llm.crowded_buckets import find_large_bucket_pairs
from chronoshelf.llm.minhash import MinHash
from chronoshelf.llm.rows import ROW_COLUMN, pack_row, unpack_row
from chronoshelf.llm.steps import materialize, materialize_persistent
from chronoshelf.llm.union_find import find_roots
from chronoshelf.llm.words import has_word
from chronoshelf.operators.skew import (
    KEY_HASH_COLUMN,
    find_hot_keys_in_sample,
    lookup_join,
    get_shuffle_partitions,
    sample_for_skew,
)
from chronoshelf.session import overriding
from chronoshelf.workspace import removing_steps

# Up to this bucket size, comparing lines directly is cheaper than pruning candidate pairs.
_SMALL_BUCKET_SIZE = 16
# Each shingle triggers an aggregate lookup by line, and the fast hash map is small by default.
_FAST_HASH_MAP_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit", 20
# Number of short lists a task holds in memory before falling back to sorting (default: 128).
_SORT_FALLBACK_CONF = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold",
    1 << 15,
)
# Intermediate results hold hashes and distinct texts, so Parquet would only discard the dictionary.
_DISABLE_DICTIONARY_CONF = "parquet.enable.dictionary", "false"

# Sampled rows and their sampling fraction.
_Sample = tuple[DataFrame, float]


def _each_line(rows: DataFrame, text: Column) -> DataFrame:
    """Return the `document`, `position`, `text` and hash (`line`) of each line containing a word."""
    return (
        rows.select("document", posexplode(split(text, "\n")).alias("position", "text"))
        .where(has_word(col("text")))
        .withColumn("line", xxhash64("text"))
    )


def _distinct_lines(lines: DataFrame) -> DataFrame:
    """Return the `first` occurrence, `text` and occurrence count (`copies`) of each `line`.

    On a hash collision, a second hash distinguishes the two texts, and `rival` holds the first
    occurrence of the other text.
    """
    secondary_hash = xxhash64(lit(1), "text")
    location = struct("document", "position").alias("first")
    min_hash_entry = F.min(struct("check", location, "text")).alias("one")
    max_hash_entry = F.min(
        struct(bitwise_not("check").alias("flipped"), location)
    ).alias("other")
    collision_location = expr(
        "if(one.check < ~other.flipped, other.first, NULL)"
    ).alias("rival")
    return (
        lines.withColumn("check", secondary_hash)
        .groupBy("line")
        .agg(min_hash_entry, max_hash_entry, count("*").alias("copies"))
        # Always true. Spark only reuses the shuffle if every consumer references every aggregate.
        .where("copies > 0 AND one.check <= ~other.flipped")
        .select("line", "one.first", "one.text", "copies", collision_location)
    )


def _drop_singleton_buckets(
    members: DataFrame, sample: _Sample | None = None
) -> DataFrame:
    """Drop buckets with a single member. Hot buckets are salted and kept regardless of count."""
    flagged = members
    partition_key = col("bucket")
    is_hot = lit(False)
    sample = sample or sample_for_skew(members)
    if hot_keys := sample and find_hot_keys_in_sample(*sample, ["bucket"]):
        flagged = members.join(
            broadcast(hot_keys.table),
            xxhash64(partition_key) == col(KEY_HASH_COLUMN),
            "left",
        )
        is_hot = col(KEY_HASH_COLUMN).isNotNull()
        partition_key = when(is_hot, xxhash64(partition_key, "line")).otherwise(
            partition_key
        )
    is_shared = is_hot | (count("*").over(Window.partitionBy(partition_key)) > 1)
    return (
        flagged.withColumn("shared", is_shared).where("shared").select(members.columns)
    )


def _bucket_members(
    lines: DataFrame, minhash: MinHash, sample: _Sample | None = None
) -> DataFrame:
    """Return the members of each `bucket` with multiple distinct lines. Nearly all have only one.

    If a `sample` of the lines is given, only its signatures are recomputed to detect hot buckets.
    """

    def assign_buckets(lines: DataFrame) -> DataFrame:
        signatures = minhash.sign(lines.select("line", "text"))
        return signatures.select(explode("bands").alias("bucket"), "line")

    return _drop_singleton_buckets(
        assign_buckets(lines), sample and (assign_buckets(sample[0]), sample[1])
    )


def _lines_with_buckets(rows: DataFrame, text: Column, minhash: MinHash) -> DataFrame:
    """Return distinct lines with their shared `buckets`. `text` is null for lines that share none.

    Signature computation and the subsequent join reuse one shuffle, so no signatures are stored.
    """
    spark = rows.sparkSession
    lines = _distinct_lines(_each_line(rows, text))
    if sample := sample_for_skew(rows):
        sample = _distinct_lines(_each_line(sample[0], text)), sample[1]
    members = _bucket_members(lines, minhash, sample).repartition("line")
    shared_buckets = members.groupBy("line").agg(
        collect_list("bucket").alias("buckets")
    )
    lines = lines.join(shared_buckets.hint("shuffle_hash"), "line", "left")
    candidate_text = when(col("buckets").isNotNull(), col("text"))
    with (
        overriding(spark, *_FAST_HASH_MAP_CONF),
        overriding(spark, *_SORT_FALLBACK_CONF),
        # A signature's buffer is larger than most lines, and the fast hash map has one memory page.
        overriding(
            spark,
            "spark.sql.shuffle.partitions",
            get_shuffle_partitions(spark) * 3 // 2,
        ),
    ):
        return materialize(lines.withColumn("text", candidate_text))


def _with_bitmaps(lines: DataFrame, minhash: MinHash) -> DataFrame:
    """Deduplicate lines and add their `bitmap`. Repartition first to avoid shuffling shingles."""
    lines = lines.repartition("line").distinct()
    with overriding(lines.sparkSession, *_FAST_HASH_MAP_CONF):
        return materialize(
            lines.join(minhash.bitmaps(lines.select("line", "text")), "line")
        )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Return distinct pairs ordered so that `a` < `b`, dropping self-pairs."""
    ordered_columns = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return (
        pairs.toDF("a", "b")
        .where(col("a") != col("b"))
        .select(*ordered_columns)
        .distinct()
    )


def _verify(pairs: DataFrame, suspects: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the first occurrences of lines `a` and `b` for each pair verified as similar."""
    for side in ("a", "b"):
        side_lookup = suspects.toDF(
            side, f"first_{side}", f"text_{side}", f"bitmap_{side}"
        )
        pairs = lookup_join(pairs, side_lookup, [side], "inner")
    candidates = pairs.where(
        minhash.may_be_similar("text_a", "text_b", "bitmap_a", "bitmap_b")
    )
    comparisons = minhash.compare(
        candidates["first_a", "first_b", "text_a", "text_b"], "text_a", "text_b"
    )
    return materialize(comparisons).where("similar").drop("similar")


def _find_additional_links(
    members: DataFrame,
    suspects: DataFrame,
    roots: DataFrame,
    checked_pairs: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Find edges connecting similar lines that share a bucket but are in different components.

    Any `checked_pairs` still in different components are known to be dissimilar.
    """
    members = materialize(
        members.join(
            roots.toDF("first", "root").hint("shuffle_hash"), "first", "left"
        ).select("line", "bucket", coalesce("root", "first").alias("set"))
    )
    unresolved_buckets = (
        members.groupBy("bucket", "set")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "set")).alias("largest"),
            F.sum("count").alias("lines"),
        )
        .where(col("largest.count") < col("lines"))
    )
    members = materialize(
        lookup_join(
            members, materialize(unresolved_buckets), ["bucket"], "inner"
        ).select(
            *members.columns,
            (col("set") == col("largest.set")).alias("in_largest"),
            (col("lines") > _SMALL_BUCKET_SIZE).alias("crowded"),
        )
    )
    small_buckets = members.where("NOT crowded")
    minority_members = small_buckets.where(~col("in_largest")).select(
        "bucket", col("line").alias("stray"), col("set").alias("stray_set")
    )
    is_canonical_pair = col("in_largest") | (col("set") < col("stray_set"))
    large_bucket_edges = find_large_bucket_pairs(
        members.where("crowded"), suspects.select("line", "text"), minhash
    )
    pairs = _canonicalize_pairs(
        minority_members.join(small_buckets, "bucket")
        .where(is_canonical_pair)
        .select("stray", "line")
    )
    pairs = materialize(pairs.join(checked_pairs, ["a", "b"], "left_anti"))
    return _verify(pairs, suspects, minhash).union(materialize(large_bucket_edges))


def _collect_positions_excluding(
    locations: DataFrame, excluded: DataFrame
) -> DataFrame:
    """Collect the `positions` for each `document` that are in `locations` but not in `excluded`."""
    included = locations.toDF("place").select(
        "place.*", lit(None).cast("int").alias("unwanted")
    )
    excluded = excluded.toDF("place").select(
        "place.document", lit(None), "place.position"
    )
    positions = array_except(collect_list("position"), collect_list("unwanted"))
    # A document's rows are scattered, so partial aggregation before the shuffle would not help.
    # Aggregation may sort the groups, and sorting by a number is much faster than by a struct.
    locations = included.union(excluded).withColumn("digest", col("document.digest"))
    by_document = locations.repartition("digest", "document").groupBy(
        "digest", "document"
    )
    return by_document.agg(positions.alias("positions")).select("document", "positions")


@removing_steps()
def _find_retained_positions(
    rows: DataFrame, text: Column, minhash: MinHash
) -> DataFrame:
    """For each `document`, return the `positions` of lines that come first in their component."""
    lines = _lines_with_buckets(rows, text, minhash)
    bucketed_lines = lines.where(col("buckets").isNotNull())
    members = bucketed_lines.select(
        "line", explode("buckets").alias("bucket"), "first", "copies"
    )
    candidates = _with_bitmaps(bucketed_lines.select("line", "first", "text"), minhash)
    pivot = max_by("line", "copies").alias("pivot")
    pivots = materialize(
        members.groupBy("bucket").agg(pivot, count("*").alias("lines"))
    )
    members = materialize(
        lookup_join(members.drop("copies"), pivots, ["bucket"], "inner")
    )
    pivot_pairs = materialize(_canonicalize_pairs(members.select("pivot", "line")))
    roots = find_roots(_verify(pivot_pairs, candidates, minhash))
    # The only pair in a two-line bucket includes the pivot, so it has already been checked.
    additional_edges = _find_additional_links(
        members.where("lines > 2"), candidates, roots, pivot_pairs, minhash
    )
    if not additional_edges.isEmpty():
        roots = find_roots(roots.union(additional_edges))
    locations = lines.select("first").union(
        lines.select("rival").where("rival IS NOT NULL")
    )
    with overriding(rows.sparkSession, *_SORT_FALLBACK_CONF):
        return materialize_persistent(
            _collect_positions_excluding(locations, roots.select("node"))
        )


def dedupe_lines(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove duplicate lines and add `n_lines` (the original line count) and `n_removed`.

    In each group of similar lines, the first by id (nulls first) and position is kept. Lines are
    split on U+000A, and those without a word are always kept. Null text stays null and has no lines.
    Rows with the same id and text are treated as one document and get the same result.
    """
    document_key = struct(col(id).alias("id"), xxhash64(col(text)).alias("digest"))
    rows = pack_row(docs, document=document_key)
    content = col(ROW_COLUMN)[text]
    with overriding(docs.sparkSession, *_DISABLE_DICTIONARY_CONF):
        retained_positions = _find_retained_positions(rows, content, minhash)

    blank_positions = transform(
        "lines", lambda line, position: when(~has_word(line), position)
    )
    positions = concat(coalesce("positions", array()), array_compact(blank_positions))
    retained_lines = transform("positions", lambda position: col("lines")[position])
    deduplicated = (
        rows.join(retained_positions.hint("shuffle_hash"), "document", "left")
        .withColumn("lines", split(content, "\n"))
        .withColumn("positions", sort_array(positions))
        .select(
            col(ROW_COLUMN)
            .withField(f"`{text}`", array_join(retained_lines, "\n"))
            .alias(ROW_COLUMN),
            coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
            coalesce(array_size("positions"), lit(0)).alias("n_kept"),
        )
        .withColumn("n_removed", col("n_lines") - col("n_kept"))
    )
    return unpack_row(deduplicated, "n_lines", "n_removed")
