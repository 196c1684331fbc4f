"""Find similar lines in large MinHash buckets without storing or shuffling candidate pairs.

Buckets that share a line form a connected component (`family`) holding variants of one or a few
lines. A line with too many shingles unique within its family cannot match any other and is pruned.
The remaining pairs are generated once each by a blocked self-join and filtered inline: by size,
then by parity bitmap, and finally by exact similarity. Comparisons are quadratic in family size,
but only the lines and the links between their sets are written to disk.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from chronoshelf.llm.minhash import MinHash
from chronoshelf.llm.similarity import (
    meets_jaccard_threshold,
    meets_jaccard_threshold_by_difference,
)
from chronoshelf.llm.steps import materialize
from chronoshelf.llm.union_find import find_roots
from chronoshelf.operators.skew import lookup_join

_PARITY_WORDS = [f"parity_{i}" for i in range(32)]
# Each line is replicated once per block of its family, so cap the block count and let blocks grow.
_BLOCK_LINES, _MAX_BLOCKS = 4096, 32
_TILE_KEYS = ["family", "block", "stray_block"]


def _assign_families(members: DataFrame) -> DataFrame:
    """Return one row per line, with its connected component as `family`."""
    min_lines = materialize(members.groupBy("bucket").agg(F.min("line").alias("least")))
    roots = find_roots(
        lookup_join(members, min_lines, ["bucket"], "inner").select("line", "least")
    )
    lines = members.select("line", "set").distinct()
    return lines.join(roots.toDF("line", "root"), "line", "left").select(
        *lines.columns, coalesce("root", "line").alias("family")
    )


def _compute_parity_bitmaps(shingles: DataFrame) -> DataFrame:
    """Compute each line's `size` and a bitmap of 64-bit words in which each shingle flips one bit.

    Shared shingles cancel out under XOR, so the Hamming distance between two bitmaps is a lower
    bound on the number of differing shingles.
    """
    word_index = shiftrightunsigned("shingle", 6) % len(_PARITY_WORDS)
    bit_mask = expr("shiftleft(1L, int(shingle & 63))")
    parity_columns = (
        bit_or(expr(f"if(word = {i}, bits, 0L)")).alias(name)
        for i, name in enumerate(_PARITY_WORDS)
    )
    return (
        shingles.groupBy("line", word_index.alias("word"))
        .agg(bit_xor(bit_mask).alias("bits"), count("*").alias("size"))
        .groupBy("line")
        .agg(F.sum("size").alias("size"), *parity_columns)
    )


def _filter_candidates(lines: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep lines with enough `shared` shingles within their family, and add parity bitmaps."""
    shingle = explode_outer(minhash.shingles("text")).alias("shingle")
    shingles = lines.select("line", shingle)
    unshared_counts = (
        minhash.each_shingle(lines.select("family", "line", "text"))
        .groupBy("family", "shingle")
        .agg(F.min("line").alias("line"), F.max("line").alias("last_line"))
        .where("line = last_line")
        .groupBy("line")
        .agg(count("*").alias("own"))
    )
    n_shared = col("shared")
    return (
        lines.join(_compute_parity_bitmaps(shingles), "line")
        .join(unshared_counts, "line", "left")
        .withColumn("shared", col("size") - coalesce("own", lit(0)))
        .where(
            meets_jaccard_threshold(n_shared, col("size"), n_shared, minhash.percent)
        )
        .drop("own")
    )


def _generate_candidate_pairs(lines: DataFrame) -> DataFrame:
    """Generate each pair of lines in the same family but different sets exactly once.

    One side's columns are prefixed with `stray_`. Lines in a family's largest set are flagged
    `settled` and are never paired with each other.
    """
    n_blocks = least(ceil(F.sum("count") / _BLOCK_LINES), lit(_MAX_BLOCKS))
    family_stats = materialize(
        lines.groupBy("family", "set")
        .count()
        .groupBy("family")
        .agg(max_by("set", "count").alias("largest"), n_blocks.alias("blocks"))
    )
    replicated = lookup_join(lines, family_stats, ["family"], "inner").select(
        *lines.drop(*_PARITY_WORDS).columns,
        # Avoiding null checks keeps the generated comparison code small enough to compile.
        *(coalesce(name, lit(0)).alias(name) for name in _PARITY_WORDS),
        (col("set") == col("largest")).alias("settled"),
        pmod(xxhash64("line"), "blocks").alias("block"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("stray_block"),
    )
    join_key_aliases = {"family": "family", "stray_block": "block"}
    smaller_set_lines = replicated.where(~col("settled")).toDF(
        *(join_key_aliases.get(name, f"stray_{name}") for name in replicated.columns)
    )
    is_canonical_pair = col("settled") | (col("set") < col("stray_set"))
    return smaller_set_lines.join(replicated, _TILE_KEYS).where(is_canonical_pair)


def find_large_bucket_pairs(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find pairs of sets with similar lines in the same family, including all same-bucket matches.

    `members` has `bucket`, `line` and `set`; `texts` has `line` and `text`.
    """
    # Colocate each family's lines so most of its shingles are aggregated before the shuffle.
    lines = materialize(
        _assign_families(members)
        .join(texts, "line")
        .repartitionByRange("family", "line")
    )
    sizes = col("size"), col("stray_size")
    # Doubles represent these counts exactly and avoid a costly overflow check on addition.
    hamming_distance = sum(
        expr(f"double(bit_count({name} ^ stray_{name}))") for name in _PARITY_WORDS
    )
    candidates = (
        _generate_candidate_pairs(materialize(_filter_candidates(lines, minhash)))
        .where(
            meets_jaccard_threshold(
                least("shared", "stray_shared"), *sizes, minhash.percent
            )
        )
        .where(
            meets_jaccard_threshold_by_difference(
                hamming_distance, *sizes, minhash.percent
            )
        )
        .select("stray_set", "set", "stray_text", "text")
    )
    # As a filter, the exact check would be pushed down into the join and stop it from compiling.
    link = when(col("similar"), array(struct("stray_set", "set")))
    return (
        minhash.compare(candidates, "stray_text", "text")
        .select(inline(link))
        .distinct()
    )
