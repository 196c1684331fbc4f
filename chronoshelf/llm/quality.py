"""Document-level and host-level quality filtering.

Rule failures are counted per host. Each host's failure rate is shrunk towards a beta prior fitted
to all hosts, so a small host is not rejected for a few bad pages. A host with many bad pages is
rejected entirely, including its pages that passed the rules.

Null or empty text has no words and fails the length rule. Rows with a null host are evaluated on
their text alone and excluded from the prior. Duplicate rows are counted and evaluated individually.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    size,
    try_parse_url,
    var_samp,
    when,
)

from chronoshelf.llm.rows import pack_row, unpack_row
from chronoshelf.llm.steps import materialize
from chronoshelf.llm.words import (
    Words,
    extend_hash,
    iter_batch_slices,
    text_or_empty,
    utf8_bytes,
)
from chronoshelf.operators.skew import lookup_join

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# The characters counted as symbols, and those that separate words.
_SYMBOLS = b"#*$%&|<>"
_SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_REPEAT_WINDOW = 5
# Bounds on the prior's effective sample size, in documents. The minimum matches a uniform prior;
# the maximum lets a large host's own data outweigh the prior.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document and its host must satisfy."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 20
    max_dup_line_percent: int = 50
    max_mean_word_length: int = 30
    max_host_failure_rate: float = 0.5

    def violations(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the quality metric columns."""
        n_words = col("n_words")
        n_lines = col("n_lines")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * col("n_symbols") > self.max_symbol_percent * n_words,
            "duplicate_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * n_lines,
            "long_words": col("word_chars") > self.max_mean_word_length * n_words,
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, defined by its mean and effective sample size in documents."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> "BetaPrior":
        """Fit per-host `failures` out of `documents` by method of moments (Kleinman, JASA 1973).

        Hosts are weighted equally so that one very large host cannot dominate the prior.
        """
        failure_rate = col("failures") / col("documents")
        moments = avg(failure_rate), var_samp(failure_rate), avg(1 / col("documents"))
        mean, variance, sampling_noise = host_stats.agg(*moments).first()
        min_strength, max_strength = _PRIOR_STRENGTH
        if variance is None or mean in (0, 1) or sampling_noise == 1:
            return cls(mean or 0.0, min_strength)
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        strength = 1 / correlation - 1 if correlation > 0 else max_strength
        return cls(mean, min(max(strength, min_strength), max_strength))

    def shrink(self, failures: Column, documents: Column) -> Column:
        return (failures + self.mean * self.strength) / (documents + self.strength)


def url_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without a leading `www.`, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def _count_characters(texts: pa.Array, characters: bytes) -> np.ndarray:
    content, offsets = utf8_bytes(texts)
    is_match = np.logical_or.reduce([content == character for character in characters])
    return np.diff(np.searchsorted(np.flatnonzero(is_match), offsets))


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    line_ids = encoded.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    line_keys = (lines.value_parent_indices().to_numpy() << 32 | line_ids)[
        has_word[line_ids]
    ]
    line_counts = np.bincount(line_keys >> 32, minlength=len(texts))
    return line_counts, line_counts - np.bincount(
        np.unique(line_keys) >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    doc_indices, starts, hashes = words.windows(_REPEAT_WINDOW)
    _, ngram_ids, occurrences = np.unique(
        extend_hash(hashes, doc_indices), return_inverse=True, return_counts=True
    )
    is_repeated = occurrences[ngram_ids] > 1
    newly_covered = np.minimum(
        np.diff(starts[is_repeated], prepend=-_REPEAT_WINDOW), _REPEAT_WINDOW
    )
    return np.bincount(doc_indices[is_repeated], newly_covered, len(words.counts))


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    metrics = np.zeros((len(QUALITY_METRICS), len(texts)), np.int64)
    for batch_slice in iter_batch_slices(texts):
        batch = texts[batch_slice]
        words = Words.of(batch)
        metrics[:, batch_slice] = (
            words.counts,
            pc.utf8_length(batch).to_numpy() - _count_characters(batch, _SPACES),
            _count_characters(batch, _SYMBOLS),
            *_count_lines(batch),
            _count_repeated_words(words),
        )
    return pa.StructArray.from_arrays(list(metrics), QUALITY_METRICS)


def add_quality_metrics(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add the `QUALITY_METRICS` columns for each text.

    These count words, code points in words, symbols, non-blank lines, non-blank lines that
    duplicate an earlier line, and words covered by repeated 5-grams.
    """
    schema = ", ".join(f"{name} BIGINT" for name in QUALITY_METRICS)
    rows = pack_row(
        docs, measures=arrow_udf(_compute_batch_metrics, schema)(text_or_empty(text))
    )
    return unpack_row(rows.select("*", "measures.*"), *QUALITY_METRICS)


def apply_quality_rules(
    docs_with_metrics: DataFrame,
    host: Column,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add `failed_rules`, the smoothed `host_failure_rate`, `host_rejected` and `kept`.

    A document is kept if it passes every rule and its host is not rejected. The rows are
    materialized so that metrics are computed only once; drop unneeded columns first.
    """
    violations = (
        when(condition, name) for name, condition in thresholds.violations().items()
    )
    rows = materialize(
        pack_row(
            docs_with_metrics, host=host, failed_rules=array_compact(array(*violations))
        )
    )
    has_failures = size("failed_rules") > 0
    host_stats = materialize(
        rows.where(col("host").isNotNull())
        .groupBy("host")
        .agg(count("*").alias("documents"), count_if(has_failures).alias("failures"))
    )
    smoothed_rate = BetaPrior.fit(host_stats).shrink(col("failures"), col("documents"))
    host_rates = host_stats.select("host", smoothed_rate.alias("host_failure_rate"))
    is_host_rejected = coalesce(
        col("host_failure_rate") > thresholds.max_host_failure_rate, lit(False)
    )
    flagged = lookup_join(rows, host_rates, ["host"], "left").withColumns(
        {"host_rejected": is_host_rejected, "kept": ~has_failures & ~is_host_rejected}
    )
    return unpack_row(
        flagged, "failed_rules", "host_failure_rate", "host_rejected", "kept"
    )
