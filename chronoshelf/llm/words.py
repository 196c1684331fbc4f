"""Whitespace tokenization: word counts in Spark, and arrays of 64-bit word hashes inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, ltrim, regexp_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Word arrays use about 20x the memory of their text, and are fastest when they fit in CPU cache.
_SLICE_BYTES = 512 << 10
# The odd multiplier used in Fibonacci hashing, as a signed integer.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15).astype(np.int64)


def text_or_empty(text_col: str) -> Column:
    return coalesce(col(text_col).cast("string"), lit(""))


def word_count(text_col: str) -> Column:
    return regexp_count(text_or_empty(text_col), lit(WORD_PATTERN)).cast("long")


def has_word(text: Column) -> Column:
    """Check if `WORD_PATTERN` matches anywhere. Unlike a regex, trimming avoids decoding."""
    return ltrim(text, lit(" \t\n\v\f\r")) != ""


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort `hashes`.

    Faster than a plain `argsort` because it presorts with the indices packed into the low bits.
    """
    index_bits = len(hashes).bit_length()
    approx_order = hashes & -(1 << index_bits)
    approx_order |= np.arange(len(hashes), dtype=np.uint32)
    approx_order.sort()
    approx_order &= (1 << index_bits) - 1
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, about `target_bytes` per slice, to bound task memory."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    for start, end in pairwise(
        [*find_run_starts(end_offsets // target_bytes).tolist(), len(texts)]
    ):
        yield slice(start, end)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets: each string's start, then the end."""
    strings = strings.cast(pa.large_string())
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def extend_hash(hashes: np.ndarray, next_values: np.ndarray | int) -> np.ndarray:
    """Return the hash of each sequence after appending one more element."""
    extended = (hashes.view(np.uint64) >> 29).view(np.int64)
    extended ^= hashes
    extended *= _HASH_MULTIPLIER
    extended += next_values
    return extended


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string by summing the hashes of its 8-byte chunks. Strings must be non-empty."""
    data, offsets = utf8_bytes(strings)
    padded = np.append(data, np.zeros(8, np.uint8))
    int64_view = np.ndarray(len(data), "<i8", padded, strides=(1,))
    chunk_counts = (np.diff(offsets) + 7) >> 3
    first_chunks = np.cumsum(chunk_counts) - chunk_counts
    starts = np.repeat(offsets[:-1] - 8 * first_chunks, chunk_counts) + np.arange(
        0, 8 * chunk_counts.sum(), 8
    )
    remaining_bytes = np.repeat(offsets[1:], chunk_counts) - starts
    chunk_hashes = int64_view[starts] << 8 * np.maximum(8 - remaining_bytes, 0)
    for next_values in (remaining_bytes, 0, 0):
        chunk_hashes = extend_hash(chunk_hashes, next_values)
    return np.add.reduceat(chunk_hashes, first_chunks)


@dataclass(frozen=True)
class Words:
    """Flattened word hashes for a batch of texts, with the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on whitespace and hash the words. Texts must be non-null."""
        trimmed = pc.ascii_trim_whitespace(texts)
        has_words = pc.binary_length(trimmed).to_numpy() > 0
        words = pc.ascii_split_whitespace(trimmed.filter(has_words))
        counts = np.zeros(len(texts), np.int64)
        counts[has_words] = words.value_lengths()
        return cls(hash_strings(words.flatten()), counts)

    def windows(
        self, ngram_size: int, whole_if_shorter: bool = False
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, first word index and hash of every word n-gram within a text."""
        text_starts = np.cumsum(self.counts) - self.counts
        hashes = self.hashes.copy()
        for step in range(1, ngram_size):
            short_text_starts = text_starts[(0 < self.counts) & (self.counts <= step)]
            short_text_hashes = hashes[short_text_starts]
            hashes[:-step] = extend_hash(hashes[:-step], self.hashes[step:])
            hashes[short_text_starts] = short_text_hashes
        min_ngrams = np.minimum(self.counts, 1) if whole_if_shorter else 0
        ngram_counts = np.maximum(self.counts - ngram_size + 1, min_ngrams)
        starts = ranges(text_starts, ngram_counts)
        return (
            np.repeat(np.arange(len(text_starts), dtype=np.int32), ngram_counts),
            starts,
            hashes[starts],
        )
