"""An n-gram language model with Katz backoff (Katz, 1987), with distributed training and scoring.

    P(w | h) = discounted count of (h, w) / total of h           if (h, w) was seen
             = backoff of h * P(w | h without its first word)    otherwise

Counts up to a limit are discounted with Good-Turing, and a context's backoff weight redistributes
exactly the leftover probability mass to the words not seen after it. The leftover unigram mass is
the probability of an out-of-vocabulary word. A context with no leftover mass has its total
incremented by one, so no word has zero probability. No n-grams are pruned.

A text is tokenized into its ASCII-lowercased words, followed by an end token. The begin token is
used only as context. A null or empty text yields only the end token. Every row is counted and
scored, including duplicates and rows with a null id. A model trained on an empty corpus gives
every text a score of 0.
"""

import json
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, log10, when, xxhash64

from chronoshelf.llm.parcels import (
    PARCEL_SCHEMA,
    RECORDS_PER_PARTITION,
    ParcelCodec,
    Records,
    coalesce_batches,
    configure_worker_allocator,
    estimate_partition_count,
    hash_to_partition,
)
from chronoshelf.llm.steps import materialize, materialize_persistent, sparing_disk
from chronoshelf.llm.words import (
    Words,
    extend_hash,
    hash_strings,
    argsort_hashes,
    ranges,
    find_run_starts,
    iter_batch_slices,
    text_or_empty,
    utf8_bytes,
)
from chronoshelf.operators.skew import lookup_join
from chronoshelf.sources.hadoop import Folder
from chronoshelf.workspace import removing_steps, store

# These tokens contain a space, so they cannot collide with a real word.
_BOUNDARY_TOKENS = ["<begin >", "<end >"]
# N-grams are deduplicated within each block of texts, so larger blocks shuffle less data.
_BLOCK_BYTES = 8 << 20
_TOKEN_BATCH_SIZE = 1 << 16
# Use more response partitions than blocks, so that few blocks share a partition.
_RESPONSE_PARTITION_FACTOR = 8

# The five XXH64 primes, and the seed used by Spark's xxhash64.
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_SPARK_SEED = 42

# An n-gram is stored as the keys of its context (first n - 1 words) and suffix (last n - 1 words).
# Its key is a hash of the two. A unigram's context is 0; its suffix and key are the word's hash.
_NGRAM_SCHEMA = "context BIGINT, suffix BIGINT, count BIGINT"
_CONTEXT_SCHEMA = "context BIGINT, total BIGINT, backoff DOUBLE"
_NGRAM_STATS_DTYPES = {"count": "i8", "total": "i8", "log_backoff": "f8"}
_BLOCK_SCHEMA = (
    "part INT, block BIGINT, ids ARRAY<BIGINT>, bounds BINARY, content BINARY"
)
_SCORE_SCHEMA = (
    "id BIGINT, n_tokens BIGINT, n_known BIGINT, unigram_score DOUBLE, score DOUBLE"
)


def good_turing_discounts(frequencies: dict[int, int], limit: int) -> list[float]:
    """Return the discounted counts for 0 to `limit`, given the number of n-grams with each count.

    A count is left undiscounted if the frequencies are too irregular to give a ratio in (0, 1).
    """
    discounted = [float(count) for count in range(limit + 1)]
    singletons = frequencies.get(1, 0)
    cutoff_mass = (limit + 1) * frequencies.get(limit + 1, 0)
    for count in range(1, limit + 1):
        if singletons > cutoff_mass and frequencies.get(count):
            turing_ratio = (
                (count + 1)
                * frequencies.get(count + 1, 0)
                / (count * frequencies[count])
            )
            ratio = (turing_ratio - cutoff_mass / singletons) / (
                1 - cutoff_mass / singletons
            )
            discounted[count] *= ratio if 0 < ratio < 1 else 1
    return discounted


def _discounted_count(discounts: list[float]) -> Column:
    count = col("count")
    return when(count < len(discounts), lit(discounts)[count]).otherwise(count)


def _ngram_key(order: int) -> Column:
    return col("suffix") if order == 1 else xxhash64("context", "suffix")


def _xxhash64(*columns: np.ndarray) -> np.ndarray:
    """Compute Spark's `xxhash64` in NumPy, for columns of longs."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> 64 - bits

    prime1, prime2, prime3, prime4, prime5 = _XXH64_PRIMES
    state = np.full(len(columns[0]), _SPARK_SEED, np.uint64)
    for values in columns:
        state = (state + prime5 + 8) ^ rotate_left(
            values.view(np.uint64) * prime2, 31
        ) * prime1
        state = rotate_left(state, 27) * prime1 + prime4
        for bits, factor in ((33, prime2), (29, prime3), (32, 1)):
            state ^= state >> bits
            state *= factor
    return state.view(np.int64)


def _keys(contexts: np.ndarray, suffixes: np.ndarray, order: int) -> np.ndarray:
    """Compute the same keys as `_ngram_key` in NumPy, for use inside a task."""
    if order == 1:
        return suffixes
    splits = range(_TOKEN_BATCH_SIZE, len(contexts), _TOKEN_BATCH_SIZE)
    return np.concatenate(
        list(map(_xxhash64, np.split(contexts, splits), np.split(suffixes, splits)))
    )


def _tokenise(texts: pa.Array) -> Words:
    batches = [
        Words.of(pc.ascii_lower(texts[batch_slice]))
        for batch_slice in iter_batch_slices(texts)
    ]
    hashes = [batch.hashes for batch in batches]
    counts = [batch.counts for batch in batches]
    return Words(np.concatenate(hashes), np.concatenate(counts))


def _has_predecessors(words: Words, min_count: int) -> np.ndarray:
    """Flag each word and boundary token preceded by at least `min_count` tokens in its text."""
    lengths = words.counts + 2
    mask = np.ones(lengths.sum(), bool)
    mask[ranges(np.cumsum(lengths) - lengths, np.minimum(lengths, min_count))] = False
    return mask


def _extract_ngrams(words: Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the context and suffix keys of every complete n-gram, in token order."""
    ends = np.cumsum(words.counts)
    boundaries = np.column_stack([ends - words.counts, ends]).ravel()
    suffixes = np.insert(
        words.hashes,
        boundaries,
        np.tile(hash_strings(pa.array(_BOUNDARY_TOKENS)), len(ends)),
    )
    contexts = np.broadcast_to(np.int64(0), len(suffixes))
    if order == 1:
        return contexts, suffixes
    for lower_order in range(1, order):
        suffixes = _keys(contexts, suffixes, lower_order)
        contexts = np.roll(suffixes, 1)
    has_context = _has_predecessors(words, order - 1)
    return contexts[has_context], suffixes[has_context]


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them."""
    key_order = argsort_hashes(keys)
    keys, ranks = keys[key_order], np.empty(len(keys), np.int32)
    is_new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    ranks[key_order] = np.cumsum(is_new, dtype=np.int32) - 1
    return keys[is_new], ranks


def _count_block(words: Words, order: int) -> Records:
    """Count each distinct n-gram in a block, sorted by context for better compression."""
    if order == 1:
        suffixes, counts = np.unique_counts(
            _extract_ngrams(words, 1)[1][_has_predecessors(words, 1)]
        )
        return {"context": np.zeros_like(suffixes), "suffix": suffixes, "count": counts}
    lower_keys, ranks = _factorize(_keys(*_extract_ngrams(words, order - 1), order - 1))
    pairs = np.roll(ranks, 1).astype(np.int64) << 32 | ranks
    has_context = _has_predecessors(words, order - 1)[
        _has_predecessors(words, order - 2)
    ]
    pairs, counts = np.unique_counts(pairs[has_context])
    return {
        "context": lower_keys[pairs >> 32],
        "suffix": lower_keys[pairs & 0xFFFFFFFF],
        "count": counts,
    }


def _sum_ngram_counts(
    context: np.ndarray, suffix: np.ndarray, count: np.ndarray
) -> Records:
    """Sum the counts of each distinct n-gram and sort the result by context."""
    hash_order = argsort_hashes(extend_hash(context, suffix))
    starts = find_run_starts(context[hash_order], suffix[hash_order])
    sums = np.add.reduceat(count[hash_order], starts)
    first_indices = hash_order[starts]
    context_order = argsort_hashes(context[first_indices])
    first_indices = first_indices[context_order]
    return {
        "context": context[first_indices],
        "suffix": suffix[first_indices],
        "count": sums[context_order],
    }


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    codec = ParcelCodec(
        {"context": "i8", "suffix": "i8", "count": "i8"},
        estimate_partition_count(texts),
    )

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in iter_batch_slices(batch["text"], _BLOCK_BYTES):
                ngrams = _count_block(_tokenise(batch["text"][block_slice]), order)
                hashes = extend_hash(ngrams["context"], ngrams["suffix"])
                yield codec.pack(hash_to_partition(hashes, codec.parts), **ngrams)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = dict.fromkeys(codec.fields, np.empty(0, np.int64))
        for chunk in codec.chunks(batches):
            ngrams = _sum_ngram_counts(
                *(np.append(acc, chunk[name]) for name, acc in ngrams.items())
            )
        yield pa.record_batch(ngrams)

    grouped_counts = codec.by_part(texts.mapInArrow(count_per_block, PARCEL_SCHEMA))
    return grouped_counts.applyInArrow(merge_counts, _NGRAM_SCHEMA)


def _compute_backoff_weights(ngrams: DataFrame, discounts: list[float]) -> DataFrame:
    """Compute each context's total and backoff weight from n-grams with a suffix `probability`."""
    leftover_mass = F.sum(col("count") - _discounted_count(discounts))
    pseudocount = (leftover_mass == 0).cast("long")
    total = F.sum("count") + pseudocount
    backoff = (leftover_mass + pseudocount) / total / (1 - F.sum("probability"))
    return ngrams.groupBy("context").agg(total.alias("total"), backoff.alias("backoff"))


def _pack_text_blocks(texts: DataFrame, num_partitions: int) -> DataFrame:
    """Pack the texts into compressed blocks, one row per block."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block_slice in iter_batch_slices(batch["text"], _BLOCK_BYTES):
                sequence_number += 1
                block_id = extend_hash(np.array([sequence_number]), 0)
                ids = batch["id"][block_slice]
                content, offsets = utf8_bytes(batch["text"][block_slice])
                yield pa.record_batch(
                    {
                        "part": hash_to_partition(block_id, num_partitions).astype(
                            np.int32
                        ),
                        "block": block_id,
                        "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
                        "bounds": [offsets.tobytes()],
                        "content": [zstandard.compress(content)],
                    }
                )

    return texts.mapInArrow(pack_blocks, _BLOCK_SCHEMA)


def _tokenise_block(block: dict) -> Words:
    buffers = block["bounds"], zstandard.decompress(block["content"])
    texts = pa.LargeStringArray.from_buffers(
        len(block["ids"]), *map(pa.py_buffer, buffers)
    )
    return _tokenise(texts)


def _lookup_ngram_stats(
    blocks: DataFrame, stats_df: DataFrame, order: int, response_codec: ParcelCodec
) -> DataFrame:
    """Look up model statistics for each block's n-grams of one order, and return them as parcels.

    Requests are deduplicated within each block, so frequent n-grams do not become hot keys.
    """
    num_partitions = response_codec.parts // _RESPONSE_PARTITION_FACTOR
    request_codec = ParcelCodec(
        {"key": "i8", "block": "i8", "slot": "i8"}, num_partitions
    )
    stats_codec = ParcelCodec({"key": "i8", **_NGRAM_STATS_DTYPES}, num_partitions)

    def pack_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                keys = np.sort(
                    _keys(*_extract_ngrams(_tokenise_block(block), order), order)
                )
                keys = keys[find_run_starts(keys)]
                partition_ids = hash_to_partition(keys, request_codec.parts)
                slots = np.arange(len(keys))
                yield request_codec.pack(
                    partition_ids, key=keys, block=block["block"], slot=slots
                )

    def pack_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches):
            key_order = argsort_hashes(table["key"].to_numpy())
            columns = dict.fromkeys(_NGRAM_STATS_DTYPES, 0)
            columns |= {
                name: table[name].to_numpy()[key_order] for name in table.column_names
            }
            yield stats_codec.pack(
                hash_to_partition(columns["key"], stats_codec.parts), **columns
            )

    def join_stats(requests: pa.Table, stats: pa.Table) -> pa.Table:
        requests, stats = request_codec.unpack(requests), stats_codec.unpack(stats)
        key_order = argsort_hashes(stats["key"])
        keys = stats["key"][key_order]
        indices = np.searchsorted(keys, requests["key"])
        found = (indices < len(keys)) & (np.append(keys, 0)[indices] == requests["key"])
        block_ids, slots, indices = (
            requests["block"][found],
            requests["slot"][found],
            indices[found],
        )
        matched_stats = {
            name: stats[name][key_order][indices] for name in _NGRAM_STATS_DTYPES
        }
        partition_ids = hash_to_partition(block_ids, response_codec.parts)
        return pa.table(
            response_codec.pack(
                partition_ids, block=block_ids, slot=slots, **matched_stats
            )
        )

    grouped_requests = request_codec.by_part(
        blocks.mapInArrow(pack_requests, PARCEL_SCHEMA)
    )
    grouped_stats = stats_codec.by_part(stats_df.mapInArrow(pack_stats, PARCEL_SCHEMA))
    responses = grouped_requests.cogroup(grouped_stats).applyInArrow(
        join_stats, PARCEL_SCHEMA
    )
    return response_codec.deliver(responses).withColumn("order", lit(order))


class _BlockNgramStats:
    """Model statistics for a block's n-grams of one order, indexed by last token position."""

    def __init__(self, words: Words, order: int, responses: Records, block: int):
        has_context = _has_predecessors(words, order - 1)
        _, slots = _factorize(_keys(*_extract_ngrams(words, order), order))
        block_rows = np.flatnonzero(responses["block"] == block)
        slot_to_response = np.full(len(slots), -1, np.int32)
        slot_to_response[responses["slot"][block_rows]] = np.arange(len(block_rows))
        self._reply_of_token = np.full(len(has_context), -1, np.int32)
        self._reply_of_token[has_context] = slot_to_response[slots]
        # Unseen n-grams have response index -1, which selects the 0 appended here.
        self._facts = {
            name: np.append(responses[name][block_rows], 0)
            for name in _NGRAM_STATS_DTYPES
        }

    def get(self, stat: str, positions: np.ndarray) -> np.ndarray:
        return self._facts[stat][self._reply_of_token[positions]]


def _log_probabilities(
    positions: np.ndarray, ngram_stats: list[_BlockNgramStats], summary: dict
) -> np.ndarray:
    """Return the log10 probabilities of the tokens at `positions`, backing off through `ngram_stats`."""
    if not ngram_stats:
        return np.zeros(len(positions))
    *lower_stats, current_stats = ngram_stats

    def get_context_stat(stat: str, positions: np.ndarray) -> np.ndarray | float:
        return (
            lower_stats[-1].get(stat, positions - 1)
            if lower_stats
            else summary["empty_context"][stat]
        )

    counts = current_stats.get("count", positions)
    discounts = np.array(summary["discounts"][len(lower_stats)])
    discounted = np.where(
        counts < len(discounts), discounts.take(counts, mode="clip"), counts
    )
    seen = counts > 0
    result = np.empty(len(positions))
    result[seen] = np.log10(
        discounted[seen] / get_context_stat("total", positions[seen])
    )
    unseen = positions[~seen]
    result[~seen] = get_context_stat("log_backoff", unseen) + _log_probabilities(
        unseen, lower_stats, summary
    )
    return result


def _score_block(
    words: Words, ngram_stats: list[_BlockNgramStats], summary: dict
) -> dict[str, np.ndarray]:
    lengths = words.counts + 1
    token_to_text = np.repeat(np.arange(len(lengths)), lengths)
    sums = np.zeros((3, len(lengths)))
    for start in range(0, len(token_to_text), _TOKEN_BATCH_SIZE):
        text_indices = token_to_text[start : start + _TOKEN_BATCH_SIZE]
        # Skip the begin token of this and each preceding text, as it is not scored.
        positions = start + np.arange(len(text_indices)) + text_indices + 1
        counts = ngram_stats[0].get("count", positions)
        unigram_scores = np.log10(
            (counts + 1) / (summary["tokens"] + summary["types"] + 1)
        )
        metrics = (
            counts > 0,
            unigram_scores,
            _log_probabilities(positions, ngram_stats, summary),
        )
        sums += [np.bincount(text_indices, metric, len(lengths)) for metric in metrics]
    return {
        "n_tokens": lengths,
        "n_known": sums[0].astype(np.int64),
        "unigram_score": sums[1],
        "score": sums[2],
    }


def _table(spark: SparkSession, folder: str, name: str, order: int) -> DataFrame:
    schema = {"ngrams": _NGRAM_SCHEMA, "contexts": _CONTEXT_SCHEMA}[name]
    return spark.read.schema(schema).parquet(f"{folder}/{name}/order={order}")


def _with_suffix_probability(
    ngrams: DataFrame, folder: str, lower_discounts: list[list[float]]
) -> DataFrame:
    """Add the `probability` of each n-gram's last word under the model of the next lower order."""
    if not lower_discounts:
        return ngrams.withColumn("probability", lit(0.0))
    spark = ngrams.sparkSession
    order = len(lower_discounts)
    lower_ngrams, contexts = (
        _table(spark, folder, name, order) for name in ("ngrams", "contexts")
    )
    probabilities = lookup_join(lower_ngrams, contexts, ["context"], "inner").select(
        _ngram_key(order).alias("suffix"),
        (_discounted_count(lower_discounts[-1]) / col("total")).alias("probability"),
    )
    return lookup_join(ngrams, materialize(probabilities), ["suffix"], "inner")


class KatzModel:
    """A Katz backoff model stored in a folder as n-gram and context tables, partitioned by order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._summary = json.loads(Folder(spark, folder).read_text("summary.json"))

    @property
    def tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self._summary["tokens"]

    @classmethod
    @removing_steps()
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        *,
        order: int = 2,
        discount_limit: int = 5,
        text: str = "text",
    ) -> "KatzModel":
        """Train a model on all documents and write it to a new folder."""
        spark = docs.sparkSession
        texts = docs.select(text_or_empty(text).alias("text"))
        configure_worker_allocator(spark)
        discounts, histograms = [], []
        for n in range(1, order + 1):
            with sparing_disk(spark):
                ngrams = store(_count_ngrams(texts, n), f"{folder}/ngrams/order={n}")
            # Counts above those needed for discounting share one histogram bucket.
            by_count = ngrams.groupBy(
                least("count", lit(discount_limit + 2)).alias("seen")
            )
            aggregates = F.count("*").alias("types"), F.sum("count").alias("tokens")
            histograms.append(by_count.agg(*aggregates).collect())
            discounted = good_turing_discounts(
                {row.seen: row.types for row in histograms[-1]}, discount_limit
            )
            ngrams = _with_suffix_probability(ngrams, folder, discounts)
            with sparing_disk(spark):
                store(
                    _compute_backoff_weights(ngrams, discounted),
                    f"{folder}/contexts/order={n}",
                )
            discounts.append(discounted)

        _, total, backoff = _table(spark, folder, "contexts", 1).first() or (0, 0, 1.0)
        summary = {
            "order": order,
            "discounts": discounts,
            "empty_context": {"total": total, "log_backoff": math.log10(backoff)},
            "tokens": sum(row.tokens for row in histograms[0]),
            "types": sum(row.types for row in histograms[0]),
            "ngrams": sum(row.types for histogram in histograms for row in histogram),
        }
        Folder(spark, folder).create_text("summary.json", json.dumps(summary))
        return cls(spark, folder)

    def _facts(self, order: int) -> DataFrame:
        """Return each n-gram's count by `key`, plus its total and backoff as a higher-order context."""
        ngrams = _table(self._spark, self._folder, "ngrams", order)
        counts = ngrams.select(_ngram_key(order).alias("key"), "count")
        if order == self._summary["order"]:
            return counts
        contexts = _table(self._spark, self._folder, "contexts", order + 1)
        weights = contexts.select("context", "total", log10("backoff"))
        return counts.join(
            weights.toDF("key", "total", "log_backoff"), "key", "full"
        ).fillna(0)

    @removing_steps()
    def score(
        self, docs: DataFrame, *, id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's integer id, `n_tokens`, `n_known`, `unigram_score` and `score`.

        `score` is the text's log10 probability. `unigram_score` is a baseline: the same under a
        unigram model with add-one smoothing. Neither the model nor its vocabulary has to fit in a
        task's memory.
        """
        configure_worker_allocator(self._spark)
        summary = self._summary
        texts = docs.select(
            col(id).cast("long").alias("id"), text_or_empty(text).alias("text")
        )
        num_partitions = max(
            estimate_partition_count(texts), summary["ngrams"] // RECORDS_PER_PARTITION
        )
        response_codec = ParcelCodec(
            {"block": "i8", "slot": "i8", **_NGRAM_STATS_DTYPES},
            num_partitions * _RESPONSE_PARTITION_FACTOR,
        )
        blocks = materialize(_pack_text_blocks(texts, response_codec.parts))
        orders = range(1, summary["order"] + 1)
        responses = (
            materialize(
                _lookup_ngram_stats(blocks, self._facts(order), order, response_codec)
            )
            for order in reversed(orders)
        )

        def score_partition(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            by_order = {
                order: responses.filter(pc.field("order") == order) for order in orders
            }

            def build_score_table(block: dict) -> pa.Table:
                words = _tokenise_block(block)
                ids = pa.array(block["ids"], pa.int64())
                ngram_stats = [
                    _BlockNgramStats(
                        words,
                        order,
                        response_codec.unpack(by_order[order]),
                        block["block"],
                    )
                    for order in orders
                ]
                return pa.table(
                    {"id": ids, **_score_block(words, ngram_stats, summary)}
                )

            return pa.concat_tables(map(build_score_table, blocks.to_pylist()))

        grouped_responses = reduce(DataFrame.union, responses).groupBy("part")
        scores = (
            blocks.groupBy("part")
            .cogroup(grouped_responses)
            .applyInArrow(score_partition, _SCORE_SCHEMA)
        )
        return materialize_persistent(scores.withColumnRenamed("id", id))
