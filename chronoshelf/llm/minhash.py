"""Banded MinHash signatures over the character shingles of lines, using built-in Spark functions."""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    bit_count,
    bit_or,
    col,
    encode,
    explode,
    expr,
    greatest,
    length,
    lit,
    make_valid_utf8,
    sequence,
    shiftright,
    shiftrightunsigned,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from chronoshelf.llm.similarity import (
    meets_jaccard_threshold,
    meets_jaccard_threshold_by_difference,
)
from chronoshelf.session import overriding

_UTF32_BYTES = 4
_SIGN_BIT = 2**31
_BITMAP_WORDS = 32


def _encode_utf32(text_col: str) -> Column:
    """Encode text as fixed-width UTF-32 to allow random access to its characters."""
    return encode(make_valid_utf8(text_col), "UTF-32")


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of `width` characters, with a Jaccard threshold of `percent`.

    A line shorter than `width` is a single shingle. Lines with similarity s match on at least one
    band with a probability of about 1 - (1 - s^rows)^bands. With the defaults that is 0.998 at the
    threshold, and more than 0.99999 at 0.9.

    As in one-permutation hashing, each shingle is hashed to one of `bins` bins, and each bin has its
    own subset of the bands. A shingle therefore updates only that part of the signature.
    """

    width: int = 8
    percent: int = 80
    bands: int = 12
    rows: int = 4
    bins: int = 4

    def shingles(self, text_col: str) -> Column:
        """Return an array of a line's distinct shingle hashes."""

        def hash_shingles(encoded: Column) -> Column:
            return transform(
                self._offsets(encoded), lambda offset: self._shingle(encoded, offset)
            )

        # Bind the bytes to a lambda variable; a column reference would copy them for every shingle.
        return array_distinct(
            transform(F.array(_encode_utf32(text_col)), hash_shingles)[0]
        )

    def each_shingle(self, lines: DataFrame) -> DataFrame:
        """Explode `text` into one row per `shingle` hash, including duplicates."""
        keys = lines.drop("text").columns
        return (
            lines.select(*keys, _encode_utf32("text").alias("wide"))
            .withColumn("offset", explode(self._offsets("wide")))
            .select(*keys, self._shingle("wide", col("offset")).alias("shingle"))
        )

    def bitmaps(self, lines: DataFrame) -> DataFrame:
        """Replace `text` with a `bitmap`, an array of longs in which each shingle sets one bit."""
        keys = lines.drop("text").columns
        word_index = shiftrightunsigned("shingle", 6) % _BITMAP_WORDS
        bit_mask = expr("shiftleft(1L, int(shingle & 63))")
        words = (
            expr(f"if(word = {index}, bits, 0L)") for index in range(_BITMAP_WORDS)
        )
        return (
            self.each_shingle(lines)
            .groupBy(*keys, word_index.alias("word"))
            .agg(bit_or(bit_mask).alias("bits"))
            .groupBy(*keys)
            .agg(F.array(*map(bit_or, words)).alias("bitmap"))
        )

    def may_be_similar(self, a: str, b: str, bitmap_a: str, bitmap_b: str) -> Column:
        """Return a cheap prefilter with no false negatives: each differing bit implies an unshared shingle."""
        differing_bits = zip_with(
            bitmap_a, bitmap_b, lambda x, y: bit_count(x.bitwiseXOR(y))
        )
        hamming_distance = aggregate(
            differing_bits, lit(0), lambda acc, bits: acc + bits
        )
        sizes = (
            greatest(length(text_col) - self.width + 1, lit(1)) for text_col in (a, b)
        )
        return meets_jaccard_threshold_by_difference(
            hamming_distance, *(size.cast("long") for size in sizes), self.percent
        )

    def compare(self, pairs: DataFrame, a: str, b: str) -> DataFrame:
        """Replace two text columns with `similar`: whether exact Jaccard similarity meets the threshold."""
        keys = pairs.drop(a, b).columns
        shingle_sets = pairs.select(
            *keys, self.shingles(a).alias(a), self.shingles(b).alias(b)
        )
        # `array_except` builds one hash table, whereas `array_intersect` builds two.
        only_a, *sizes = (
            F.size(array).cast("long") for array in (array_except(a, b), a, b)
        )
        return shingle_sets.select(
            *keys,
            meets_jaccard_threshold(sizes[0] - only_a, *sizes, self.percent).alias(
                "similar"
            ),
        )

    def sign(self, lines: DataFrame) -> DataFrame:
        """Replace `text` with its signature, one row of `bands` per bin. Other columns identify the line."""
        keys = lines.drop("text").columns
        rng = random.Random(0)

        def next_min_hash() -> Column:
            # An odd multiplier permutes 32-bit integers. Flipping the sign bit gives unsigned ordering.
            return (
                F.min(col("draw") * (rng.getrandbits(31) | 1)).cast("long") + _SIGN_BIT
            )

        band_indices = range(-(-self.bands // self.bins))
        bands = F.array(
            *(
                xxhash64(*(next_min_hash() for _ in range(self.rows)))
                for _ in band_indices
            )
        )
        bin_index = shiftright(shiftrightunsigned("shingle", 32) * self.bins, 32).cast(
            "int"
        )
        hash32 = col("shingle").bitwiseXOR(_SIGN_BIT).cast("int")
        shingles = self.each_shingle(lines)
        # Integer wraparound is intended. Expressions keep the ANSI mode they were created with.
        with overriding(lines.sparkSession, "spark.sql.ansi.enabled", "false"):
            binned_hashes = shingles.select(
                *keys, bin_index.alias("bin"), hash32.alias("draw")
            )
            return (
                binned_hashes.groupBy(*keys, "bin")
                .agg(bands.alias("bands"))
                .drop("bin")
            )

    def _offsets(self, encoded: Column | str) -> Column:
        last_offset = greatest(length(encoded) - self.width * _UTF32_BYTES + 1, lit(1))
        return sequence(lit(1), last_offset, lit(_UTF32_BYTES))

    def _shingle(self, encoded: Column | str, offset: Column) -> Column:
        return xxhash64(substring(encoded, offset, self.width * _UTF32_BYTES))
