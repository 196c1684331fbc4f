"""Count tokens using a cache keyed by content hash and tokenizer hash.

Only distinct texts missing from the cache are tokenized, and their counts are appended to it, so a
mostly unchanged corpus costs a scan and a join. Null text is treated as empty. Every input row,
including duplicates, produces one output row.
"""

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib import metadata

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from chronoshelf.llm import blobs
from chronoshelf.llm.rows import pack_row, unpack_row
from chronoshelf.llm.steps import materialize, sparing_disk
from chronoshelf.llm.words import iter_batch_slices, text_or_empty, utf8_bytes
from chronoshelf.operators.skew import lookup_join

TokenCounter = Callable[[pa.Array], np.ndarray]

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_SCHEMA = "blob BINARY, n_tokens BIGINT"
_COUNT_BATCH_BYTES = 4 << 20
# An encoding uses about 100 times as much memory as its input text.
_ENCODE_BATCH_BYTES = 256 << 10
_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_LENGTH = 40
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a vocabulary file and the name of the library that loads it."""

    library: str
    vocabulary: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """Load a `.json` or `.model` file from `folder`, which defaults to `$TOKENIZER_DIR`."""
        extension = os.path.splitext(name)[1]
        if extension not in _LIBRARY_BY_EXTENSION:
            raise ValueError(f"{name} is neither a .json nor a .model file")
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as file:
            return cls(_LIBRARY_BY_EXTENSION[extension], file.read())

    @property
    def version(self) -> str:
        """A hash of everything besides the text that affects token counts."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.vocabulary).hexdigest()

    def counter(self) -> TokenCounter:
        """Build a token counter with no truncation, padding or added special tokens."""
        if self.library == "sentencepiece":
            model = sentencepiece.SentencePieceProcessor(model_proto=self.vocabulary)
            return _make_full_text_counter(
                lambda texts: model.encode(texts, num_threads=1)
            )
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self.vocabulary)
        model.no_truncation()
        model.no_padding()
        count_fn = _make_full_text_counter(
            lambda texts: model.encode_batch_fast(texts, add_special_tokens=False)
        )
        return (
            _make_per_word_counter(count_fn)
            if _splits_on_word_boundaries(self.vocabulary)
            else count_fn
        )


def _make_full_text_counter(encode: Callable[[list[str]], list]) -> TokenCounter:
    def count_full_text(texts: pa.Array) -> np.ndarray:
        batches = (
            texts[batch_slice].to_pylist()
            for batch_slice in iter_batch_slices(texts, _ENCODE_BATCH_BYTES)
        )
        return np.fromiter(
            (len(ids) for batch in batches for ids in encode(batch)), np.int64
        )

    return count_full_text


def _splits_on_word_boundaries(vocabulary: bytes) -> bool:
    """Return whether the space before a word always starts a token, regardless of context."""
    config = json.loads(vocabulary)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config.get("added_tokens", [])
        )
    )


def _make_per_word_counter(count_fn: TokenCounter) -> TokenCounter:
    """Wrap `count_fn` to give the same counts while tokenizing each distinct word only once."""
    piece_cache: dict[str, int] = {}

    def count_by_word(texts: pa.Array) -> np.ndarray:
        content, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        next_bytes = content[1:]
        is_boundary[:-2] = (content[:-1] == 0x20) & (next_bytes > 0x20)
        is_boundary[:-2] &= ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(piece_offsets), pa.py_buffer(content)
        pieces = pa.LargeStringArray.from_buffers(len(piece_offsets) - 1, *buffers)

        encoded = pieces.dictionary_encode()
        unique_pieces = encoded.dictionary.to_numpy(zero_copy_only=False)
        token_counts = np.array(
            [piece_cache.get(piece, -1) for piece in unique_pieces], np.int64
        )
        miss_indices = np.flatnonzero(token_counts < 0)
        token_counts[miss_indices] = count_fn(encoded.dictionary.take(miss_indices))
        if len(piece_cache) < _MAX_CACHED_PIECES:
            new_entries = zip(
                unique_pieces[miss_indices], token_counts[miss_indices].tolist()
            )
            piece_cache.update(
                entry
                for entry in new_entries
                if len(entry[0]) <= _MAX_CACHED_PIECE_LENGTH
            )
        prefix_sums = np.concatenate(
            [[0], np.cumsum(token_counts[encoded.indices.to_numpy()])]
        )
        return np.diff(prefix_sums[np.searchsorted(piece_offsets, text_offsets)])

    return count_by_word


def _count_blob_tokens(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    broadcast_tokenizer = texts.sparkSession.sparkContext.broadcast(
        (tokenizer.library, tokenizer.vocabulary)
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_fn = None
        for batch in batches:
            count_fn = count_fn or Tokenizer(*broadcast_tokenizer.value).counter()
            for batch_slice in iter_batch_slices(batch["text"], _COUNT_BATCH_BYTES):
                counts = count_fn(batch["text"][batch_slice])
                yield pa.record_batch(
                    {"blob": batch["blob"][batch_slice], "n_tokens": counts}
                )

    return texts.select("blob", "text").mapInArrow(count_batch_tokens, _CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    *,
    text: str = "text",
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add `n_tokens` and cache the counts of new texts in `cache_dir`.

    If given, `normalise` is applied to the text before hashing and tokenization. Any number of
    tokenizers can share one cache. Duplicate counts appended by two runs are harmless.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir}/tokenizer={tokenizer.version}"
    content = normalise(text_or_empty(text)) if normalise else text_or_empty(text)
    rows = pack_row(docs, blob=blobs.content_hash(content))

    cached_counts = blobs.read_parquet_or_empty(
        spark, cache_path, _CACHE_SCHEMA
    ).dropDuplicates(["blob"])
    cache_lookup = materialize(
        rows.select("blob").distinct().join(cached_counts, "blob", "left")
    )
    counts = cache_lookup.where(col("n_tokens").isNotNull())
    cache_misses = materialize(
        cache_lookup.where(col("n_tokens").isNull()).select("blob")
    )
    if not cache_misses.isEmpty():
        new_counts = materialize(
            _count_blob_tokens(
                blobs.fetch_texts(docs, content, cache_misses), tokenizer
            )
        )
        with sparing_disk(spark):
            new_counts.write.parquet(cache_path, mode="append")
        counts = counts.union(new_counts)
    return unpack_row(lookup_join(rows, counts, ["blob"], "left"), "n_tokens")
