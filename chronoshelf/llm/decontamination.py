"""Detect benchmark contamination in documents using greedy string tiling (Wise, 1993).

Documents and items are joined on seeds: shared n-grams of `min_match` words. When the seeds could
cover enough of an item, the longest common runs are greedily marked as non-overlapping tiles. An
item has leaked if its tile coverage reaches the threshold, regardless of tile order.

Here a word is a lowercased run of letters, digits and combining marks. Null and empty texts never
match, nor do items shorter than `min_match` words. Items are deduplicated, but duplicate documents
are each reported. Null IDs are passed through unchanged.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from chronoshelf.llm.rows import exclude_keys
from chronoshelf.llm.steps import materialize
from chronoshelf.llm.words import (
    Words,
    ranges,
    find_run_starts,
    iter_batch_slices,
    text_or_empty,
)

_KARP_RABIN_BASE = 1_000_003
_KARP_RABIN_MODULUS = (1 << 61) - 1
_TILES_SCHEMA = "ARRAY<STRUCT<item_start: BIGINT, doc_start: BIGINT, length: BIGINT>>"

# Word hashes. None stands for a word that is already marked or cannot be part of any tile.
Tokens = list[int | None]


def _rolling_hashes(tokens: Tokens, length: int) -> list[tuple[int, int]]:
    """Return the Karp-Rabin hash and start offset of every window of `length` unmarked tokens."""
    base_power = pow(_KARP_RABIN_BASE, length, _KARP_RABIN_MODULUS)
    hashes, window_hash, run_length = [], 0, 0
    for end, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing = tokens[end - length] * base_power if run_length > length else 0
        window_hash = (
            window_hash * _KARP_RABIN_BASE + token - outgoing
        ) % _KARP_RABIN_MODULUS
        if run_length >= length:
            hashes.append((window_hash, end - length + 1))
    return hashes


def _find_matches(item: Tokens, doc: Tokens, length: int) -> Iterator[tuple[int, int]]:
    """Yield start offsets of `length`-token matches, skipping any marked during iteration."""
    starts_by_hash = defaultdict(list)
    for window_hash, doc_pos in _rolling_hashes(doc, length):
        starts_by_hash[window_hash].append(doc_pos)
    for window_hash, item_pos in _rolling_hashes(item, length):
        for doc_pos in starts_by_hash.get(window_hash, ()):
            window = item[item_pos : item_pos + length]
            if None in window:
                break
            if window == doc[doc_pos : doc_pos + length]:
                yield item_pos, doc_pos


def greedy_string_tiling(
    item: Tokens, doc: Tokens, min_match: int
) -> list[tuple[int, int, int]]:
    """Return tiles as (item start, document start, length), longest first and then by position."""
    item, doc, tiles = list(item), list(doc), []
    lengths = range(min_match, min(len(item), len(doc)) + 1)
    while n_feasible := bisect_left(
        lengths, True, key=lambda n: not any(_find_matches(item, doc, n))
    ):
        length = lengths[n_feasible - 1]
        lengths = lengths[: n_feasible - 1]
        for item_pos, doc_pos in _find_matches(item, doc, length):
            item[item_pos : item_pos + length] = doc[doc_pos : doc_pos + length] = [
                None
            ] * length
            tiles.append((item_pos, doc_pos, length))
    return tiles


def _normalize_and_tokenize(texts: pa.Array) -> Words:
    return Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM ]+", " ")
    )


class _BenchmarkIndex:
    """Inverted index of the seed n-grams in one block of benchmark items."""

    def __init__(self, texts: pa.Array, min_match: int, min_coverage: float):
        self.min_match = min_match
        self.min_coverage = min_coverage
        words = _normalize_and_tokenize(texts)
        self.tokens = words.hashes
        self.sizes = words.counts
        self.ends = np.cumsum(words.counts)
        item_indices, starts, seeds = words.windows(min_match)
        order = np.argsort(seeds)
        self.owners = item_indices[order]
        self.starts = starts[order]
        self.seed_starts = find_run_starts(seeds[order])
        self.seed_counts = np.diff(self.seed_starts, append=len(seeds))
        self.seeds = pd.Index(seeds[order][self.seed_starts])

    def _candidates(self, seeds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (item, matched seeds) where the given distinct seeds could reach `min_coverage`."""
        postings = ranges(self.seed_starts[seeds], self.seed_counts[seeds])
        order = np.argsort(self.starts[postings])
        postings = postings[order]
        seeds = np.repeat(seeds, self.seed_counts[seeds])[order]
        gaps = np.diff(self.starts[postings], prepend=-self.min_match)
        run_starts = find_run_starts(self.owners[postings])
        items = self.owners[postings[run_starts]]
        run_ends = [*run_starts[1:], len(postings)]
        max_coverage = (
            np.add.reduceat(np.minimum(gaps, self.min_match), run_starts)
            / self.sizes[items]
        )
        for index in np.flatnonzero(max_coverage >= self.min_coverage):
            yield items[index], seeds[run_starts[index] : run_ends[index]]

    def _tiles(self, item: int, tokens: np.ndarray, starts: np.ndarray) -> list[tuple]:
        """Tile an item against the document words its seeds cover, since no others can match."""
        covered = np.unique(starts[:, None] + np.arange(self.min_match))
        positions = np.insert(
            covered, np.flatnonzero(np.diff(covered) > 1) + 1, -1
        ).tolist()
        doc_tokens = [None if pos < 0 else int(tokens[pos]) for pos in positions]
        item_tokens = self.tokens[
            self.ends[item] - self.sizes[item] : self.ends[item]
        ].tolist()
        return [
            (start, positions[i], n)
            for start, i, n in greedy_string_tiling(
                item_tokens, doc_tokens, self.min_match
            )
        ]

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, float, list[tuple]]]:
        """Yield (document index, item index, coverage, tiles) for every leak."""
        words = _normalize_and_tokenize(texts)
        doc_indices, starts, hashes = words.windows(self.min_match)
        seeds = self.seeds.get_indexer(hashes)
        tokens = words.hashes
        doc_offsets = np.cumsum(words.counts) - words.counts
        hits = np.flatnonzero(seeds >= 0)
        for doc_hits in np.split(hits, find_run_starts(doc_indices[hits]))[1:]:
            doc_index = doc_indices[doc_hits[0]]
            for item, item_seeds in self._candidates(np.unique(seeds[doc_hits])):
                tiles = self._tiles(
                    item, tokens, starts[doc_hits[np.isin(seeds[doc_hits], item_seeds)]]
                )
                coverage = sum(length for *_, length in tiles) / self.sizes[item]
                if coverage >= self.min_coverage:
                    tiles = [
                        (start, pos - doc_offsets[doc_index], n)
                        for start, pos, n in tiles
                    ]
                    yield doc_index, item, coverage, tiles


def _text_digest(text: str) -> Column:
    return xxhash64(text_or_empty(text)).alias("text_digest")


def _scan_for_items(
    texts: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Broadcast one block of benchmark items and scan all texts for them."""
    items_bc = texts.sparkSession.sparkContext.broadcast(items.toArrow())
    schema = texts.select("id", "text_digest").schema.add(items.schema["item_id"])
    schema = (
        schema.add("coverage", "double")
        .add("tiles", schema.fromDDL(_TILES_SCHEMA))
        .toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _BenchmarkIndex(
            items_bc.value["text"].combine_chunks(), min_match, min_coverage
        )
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                if leaks := list(index.leaks(batch["text"][batch_slice])):
                    doc_indices, item_indices, coverages, tiles = map(list, zip(*leaks))
                    doc_columns = (
                        batch[batch_slice]
                        .drop_columns("text")
                        .take(doc_indices)
                        .columns
                    )
                    item_ids = (
                        items_bc.value["item_id"].take(item_indices).combine_chunks()
                    )
                    yield pa.record_batch(
                        [*doc_columns, item_ids, coverages, tiles], arrow_schema
                    )

    return texts.mapInArrow(scan_partition, schema)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = 4,
    min_coverage: float = 0.5,
    block_bytes: int = 8 << 20,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the ID, `text_digest`, `item_id`, `coverage` and `tiles` per document and leaked item.

    `benchmark` has `item_id` and `text`. Tile positions are 0-based word offsets. The benchmark is
    measured and split into blocks of about `block_bytes`. A task holds one block in memory, and
    each block requires a full corpus scan.
    """
    texts = docs.select(
        col(id).alias("id"), _text_digest(text), text_or_empty(text).alias("text")
    )
    items = materialize(
        benchmark.select("item_id", text_or_empty("text").alias("text")).distinct()
    )
    n_bytes = items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[
        0
    ]
    n_blocks = max(1, math.ceil((n_bytes or 0) / block_bytes))
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    leaks_per_block = (
        _scan_for_items(texts, items.where(block_id == i), min_match, min_coverage)
        for i in range(n_blocks)
    )
    return materialize(
        reduce(DataFrame.union, leaks_per_block).withColumnRenamed("id", id)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Drop rows flagged by `find_leaks`. Rows sharing an ID are each checked on their own text."""
    leaks = find_leaks(docs, benchmark, id=id, text=text, **options)
    return exclude_keys(
        docs, struct(id, _text_digest(text)), leaks.select(struct(id, "text_digest"))
    )
