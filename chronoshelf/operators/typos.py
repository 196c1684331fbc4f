"""Fuzzy matching at edit distance 1 using symmetric deletion, without pairwise comparison.

A stem is a text with one character deleted. Two distinct texts are one edit apart if and only if
one is a stem of the other, or they have the same stem at the same position. The search is therefore
an equi-join on stems. Only stem hashes are shuffled at first; the few that both sides share are
then resolved to strings and compared exactly.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    when,
)

from chronoshelf.functions.text import remove_char_at
from chronoshelf.operators.skew import repartition_for_sort, repartition_across_cores
from chronoshelf.workspace import materialize

# `slot` is part of the join key: the position of a substitution, or one of these two sentinels.
_CHARACTER_MISSING, _CHARACTER_EXTRA = -1, -2
_HASH_BASE = 0x9E3779B97F4A7C15
_TEXT_BATCH_SIZE = 1000
_SIGNATURE_COLUMNS = ["stem_hash", "slot"]


def _compute_stem_hashes(texts: DataFrame) -> DataFrame:
    """Return a narrow row per stem of each text, plus one at position 0 for the full text.

    The hash is polynomial, so prefix sums give all of a text's stem hashes in linear time.
    """

    def hash_stems(batches):
        chunks = (pa.table(batch).to_batches(_TEXT_BATCH_SIZE) for batch in batches)
        for batch in chain.from_iterable(chunks):
            strings = batch["text"].to_pylist()
            sizes = np.array([len(string) + 1 for string in strings])
            offsets = sizes.cumsum() - sizes
            position = np.arange(sizes.sum()) - offsets.repeat(sizes)
            encoded = "".join(" " + string for string in strings).encode("utf-32-le")
            char_codes = (np.frombuffer(encoded, "<u4").astype(np.uint64) + 1) * (
                position > 0
            )
            terms = (
                char_codes
                * np.full(sizes.max(), _HASH_BASE, np.uint64).cumprod()[position]
            )
            running_sum = terms.cumsum()
            prefix_hash = running_sum - terms - running_sum[offsets].repeat(sizes)
            suffix_hash = running_sum[offsets + sizes - 1].repeat(sizes) - running_sum
            # Characters after the deletion shift left by one, so they get one less factor of the base.
            hashes = np.where(
                position > 0,
                prefix_hash * _HASH_BASE + suffix_hash,
                suffix_hash * _HASH_BASE,
            )
            yield pa.record_batch(
                {
                    "text_id": batch["text_id"].to_numpy().repeat(sizes),
                    "position": position.astype(np.int32),
                    "stem_hash": hashes.view(np.int64),
                    "starts_run": char_codes != np.roll(char_codes, 1),
                }
            )

    schema = "text_id BIGINT, position INT, stem_hash BIGINT, starts_run BOOLEAN"
    return repartition_across_cores(texts, "text_id").mapInArrow(hash_stems, schema)


def _build_signatures(
    texts: DataFrame, shorter_slot: int, longer_slot: int
) -> DataFrame:
    """Return each stem hash once per slot in which it can match the other side."""
    position = col("position")
    # Deleting any character in a run of repeats gives the same stem, so count only the first.
    slots = (
        when(position == 0, array(lit(shorter_slot)))
        .when(col("starts_run"), array(position, lit(longer_slot)))
        .otherwise(array(position))
    )
    return (
        _compute_stem_hashes(texts)
        .withColumn("slot", explode(slots))
        .drop("starts_run")
    )


def _filter_shared_signatures(
    signatures: DataFrame, texts: DataFrame, other_signatures: DataFrame
) -> DataFrame:
    """Keep signatures also in `other_signatures`. Each character of `texts` yields up to two."""
    (max_signatures,) = texts.agg(F.sum(2 * length("text").cast("long") + 1)).first()
    repartitioned = repartition_for_sort(
        signatures, max_signatures or 0, *_SIGNATURE_COLUMNS
    )
    return repartitioned.join(other_signatures, _SIGNATURE_COLUMNS, "left_semi")


def _resolve_stems(signatures: DataFrame, texts: DataFrame) -> DataFrame:
    stem = remove_char_at(col("text"), col("position"))
    return signatures.join(texts, "text_id").select("text", stem.alias("stem"), "slot")


def find_one_edit_matches(queries: DataFrame, known: DataFrame) -> DataFrame:
    """Match query texts to known texts at edit distance 1.

    Returns each matched query `text`, its number of `matches` and the `first` match in sort order.
    Both inputs must have one column of distinct non-null texts, and no text in common. An edit
    inserts, deletes or substitutes one code point, anywhere in a text of any length.
    """
    combined = queries.select("*", lit(False)).union(known.select("*", lit(True)))
    texts = materialize(
        combined.toDF("text", "known").withColumn(
            "text_id", monotonically_increasing_id()
        )
    )
    queries = texts.where("NOT known")
    known = texts.where("known")
    query_signatures = materialize(
        _build_signatures(queries, _CHARACTER_MISSING, _CHARACTER_EXTRA)
    )
    known_signatures = _build_signatures(known, _CHARACTER_EXTRA, _CHARACTER_MISSING)
    shared_signatures = materialize(
        _filter_shared_signatures(known_signatures, known, query_signatures)
    )
    matches_by_stem = (
        _resolve_stems(shared_signatures, known)
        .groupBy("stem", "slot")
        .agg(count("*").alias("matches"), F.min("text").alias("first"))
    )
    return (
        _resolve_stems(
            _filter_shared_signatures(query_signatures, queries, shared_signatures),
            queries,
        )
        .join(matches_by_stem, ["stem", "slot"])
        .groupBy("text")
        .agg(F.sum("matches").alias("matches"), F.min("first").alias("first"))
    )
