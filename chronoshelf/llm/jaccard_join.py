"""An exact Jaccard self-join on word n-grams by vertical partitioning (Rong et al., ICDE 2017).

N-grams are ordered by their 64-bit hash, except that those found in more than `max_rare` documents
come last. That ordering is partitioned into fragments. Each fragment counts the partial overlap of
its co-occurring pairs, and the counts are summed per pair. No text is shuffled and no set is
replicated.

The last fragment holds each document's `tail`: boilerplate and n-grams shared by large groups of
duplicates. Enumerating its pairs would be quadratic, so it is handled in two other ways. Candidate
pairs from other fragments have their tails intersected directly. Pairs linked by tail overlap
alone are counted without being enumerated, in `common_tails`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    size,
    sort_array,
)

from chronoshelf.llm.common_tails import find_tail_links
from chronoshelf.llm.parcels import (
    PARCEL_SCHEMA,
    ParcelCodec,
    estimate_partition_count,
    hash_to_partition,
)
from chronoshelf.llm.rows import deduplicate_by_id, exclude_keys
from chronoshelf.llm.similarity import meets_jaccard_threshold
from chronoshelf.llm.steps import materialize, materialize_persistent
from chronoshelf.llm.union_find import find_roots
from chronoshelf.llm.words import (
    Words,
    extend_hash,
    argsort_hashes,
    ranges,
    find_run_starts,
    iter_batch_slices,
    text_or_empty,
)
from chronoshelf.workspace import removing_steps

# Enough fragments to balance the load across a small cluster's tasks.
_MIN_FRAGMENTS = 256
# Bytes of input text whose postings are packed into one batch.
_PACKED_BYTES = 4 << 20
# Each row holds either a pair's overlap in one fragment, or a tail n-gram of document `a`.
_OVERLAP_SCHEMA = pa.schema(dict.fromkeys(["a", "b", "overlap", "gram"], pa.int64()))


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram count, and the n-gram hashes flattened in text order."""
    sizes = np.zeros(len(texts), np.int64)
    hashes = [np.empty(0, np.int64)]
    for batch_slice in iter_batch_slices(texts):
        words = Words.of(pc.ascii_lower(texts[batch_slice]))
        doc_indices, _, ngrams = words.windows(width, whole_if_shorter=True)
        dedup_keys = extend_hash(ngrams, doc_indices)
        order = argsort_hashes(dedup_keys)
        distinct_mask = np.zeros(len(ngrams), bool)
        distinct_mask[order[find_run_starts(dedup_keys[order])]] = True
        sizes[batch_slice] = np.bincount(
            doc_indices[distinct_mask], minlength=len(words.counts)
        )
        hashes.append(ngrams[distinct_mask])
    return sizes, np.concatenate(hashes)


def _assign_fragments(
    ngrams: np.ndarray, salt: int, fragments: int, max_rare: int
) -> np.ndarray:
    """Hash-partition postings into fragments by n-gram, salting keys that are hot in this batch.

    A hot n-gram's original fragment keeps just enough postings to detect that it is common. The
    salted fragment receives the overflow, which is also enough to detect this.
    """
    fragment_ids = hash_to_partition(ngrams, fragments)
    values, counts = np.unique(ngrams, return_counts=True)
    is_hot = counts >= 2 * (max_rare + 1)
    hot_rows = np.flatnonzero(
        pc.is_in(ngrams, pa.array(values[is_hot])).to_numpy(zero_copy_only=False)
    )
    overflow = hot_rows[argsort_hashes(ngrams[hot_rows])][
        ranges(0, counts[is_hot]) > max_rare
    ]
    fragment_ids[overflow] = hash_to_partition(
        extend_hash(ngrams[overflow] + salt, 0), fragments
    )
    return fragment_ids


def _count_partial_overlaps(
    ngrams: np.ndarray, ids: np.ndarray, max_rare: int
) -> pa.Table:
    """Count the n-grams shared by each document pair. Postings must be sorted by n-gram."""
    positions = np.flatnonzero(ngrams[1:] == ngrams[:-1])
    left_positions = [positions]
    right_positions = [positions + 1]
    for distance in range(2, max_rare):
        positions = positions[positions + distance < len(ngrams)]
        positions = positions[ngrams[positions + distance] == ngrams[positions]]
        left_positions.append(positions)
        right_positions.append(positions + distance)
    left_ids = ids[np.concatenate(left_positions)]
    right_ids = ids[np.concatenate(right_positions)]
    pairs = pa.table(
        {"a": np.minimum(left_ids, right_ids), "b": np.maximum(left_ids, right_ids)}
    )
    pair_counts = pairs.group_by(["a", "b"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return pair_counts.rename_columns({"count_all": "overlap"})


def _count_overlaps_by_fragment(
    texts: DataFrame, width: int, fragments: int, max_rare: int
) -> DataFrame:
    codec = ParcelCodec({"gram": "i8", "id": "i8"}, fragments)

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], _PACKED_BYTES):
                ids = batch["id"][batch_slice].to_numpy()
                sizes, ngrams = _hash_shingles(batch["text"][batch_slice], width)
                fragment_ids = _assign_fragments(ngrams, ids[0], fragments, max_rare)
                yield codec.pack(fragment_ids, gram=ngrams, id=np.repeat(ids, sizes))

    def align_schema(rows: pa.Table) -> list[pa.RecordBatch]:
        table = pa.concat_tables(
            [_OVERLAP_SCHEMA.empty_table(), rows], promote_options="default"
        )
        return table.to_batches()

    def count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = ids = common_ngrams = np.empty(0, np.int64)
        # Stream out postings of common n-grams without buffering, since their number is unbounded.
        for chunk in codec.chunks(batches):
            ngrams = np.append(ngrams, chunk["gram"])
            ids = np.append(ids, chunk["id"])
            order = argsort_hashes(ngrams)
            ngrams, ids = ngrams[order], ids[order]
            starts = find_run_starts(ngrams)
            frequencies = np.diff(starts, append=len(ngrams))
            is_common = (frequencies > max_rare) | np.isin(
                ngrams[starts], common_ngrams
            )
            common_ngrams = np.union1d(common_ngrams, ngrams[starts[is_common]])
            in_tail = np.repeat(is_common, frequencies)
            yield from align_schema(
                pa.table({"a": ids[in_tail], "gram": ngrams[in_tail]})
            )
            ngrams, ids = ngrams[~in_tail], ids[~in_tail]
        yield from align_schema(_count_partial_overlaps(ngrams, ids, max_rare))

    by_fragment = codec.by_part(texts.mapInArrow(pack_postings, PARCEL_SCHEMA))
    return by_fragment.applyInArrow(
        count_overlaps, ", ".join(f"{name} BIGINT" for name in _OVERLAP_SCHEMA.names)
    )


def _summarize_sets(texts: DataFrame, overlaps: DataFrame, width: int) -> DataFrame:
    """Return each document's `id`, shingle set `size`, `tail` and `tail_size`."""

    @arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(_hash_shingles(texts, width)[0])

    tails = (
        overlaps.where(col("gram").isNotNull())
        .groupBy(col("a").alias("id"))
        .agg(sort_array(collect_list("gram")).alias("tail"))
    )
    return (
        texts.select("id", count_shingles("text").alias("size"))
        .join(tails, "id", "left")
        .withColumn("tail", coalesce("tail", array()))
        .withColumn("tail_size", size("tail").cast("long"))
    )


def _find_links_by_total_overlap(
    overlaps: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return pairs (`a`, `b`) that meet the threshold on total overlap but not on tails alone."""

    def join_both_sides(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            aliased_columns = (
                col(column).alias(f"{column}_{side}") for column in columns
            )
            pairs = pairs.join(
                sets.select(col("id").alias(side), *aliased_columns), side
            )
        return pairs

    sizes = (col("size_a"), col("size_b"))
    rare_overlap = col("overlap")
    totals = (
        overlaps.where(rare_overlap.isNotNull())
        .groupBy("a", "b")
        .agg(F.sum(rare_overlap).alias("overlap"))
    )
    max_overlap = rare_overlap + least("tail_size_a", "tail_size_b")
    candidates = join_both_sides(totals, "size", "tail_size").where(
        meets_jaccard_threshold(max_overlap, *sizes, percent)
    )
    tail_overlap = size(array_intersect("tail_a", "tail_b")).cast("long")
    is_linked = meets_jaccard_threshold(
        rare_overlap + tail_overlap, *sizes, percent
    ) & ~meets_jaccard_threshold(tail_overlap, *sizes, percent)
    return join_both_sides(candidates, "tail").where(is_linked).select("a", "b")


@removing_steps()
def similar_documents(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    max_rare: int = 8,
    fragments: int | None = None,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's integer ID, `n_shingles`, `component_id` and `n_links`.

    Shingles are a document's distinct n-grams of `width` words after ASCII lowercasing. A shorter
    document forms a single shingle. Two documents are linked if their Jaccard similarity is at
    least `percent`%, and each connected component is labeled with its smallest ID. `max_rare` and
    `fragments` only affect how the work is partitioned.

    A text without words has no links. Rows are deduplicated by ID, keeping the greatest text. A
    row with a null ID has no links and no component.
    """
    if not 0 < percent <= 100 or width < 1 or max_rare < 2:
        raise ValueError(
            "percent must be from 1 to 100, width at least 1 and max_rare at least 2"
        )
    texts = docs.select(
        col(id).cast("long").alias("id"), text_or_empty(text).alias("text")
    )
    fragments = fragments or max(_MIN_FRAGMENTS, estimate_partition_count(texts))
    texts = deduplicate_by_id(texts, "id", "text")

    overlaps = materialize(
        _count_overlaps_by_fragment(texts.dropna(), width, fragments, max_rare)
    )
    sets = materialize(_summarize_sets(texts, overlaps, width))
    pairs = materialize(_find_links_by_total_overlap(overlaps, sets, percent))
    tail_links = materialize(find_tail_links(sets, percent))

    roots = find_roots(pairs.union(tail_links.select("id", explode("joined_to"))))
    degrees = (
        pairs.select(explode(array("a", "b")).alias("id"), lit(1).alias("links"))
        .union(tail_links.select("id", "links"))
        .groupBy("id")
        .agg(F.sum("links").alias("links"))
    )
    doc_stats = sets.join(roots.toDF("id", "root"), "id", "left").join(
        degrees, "id", "left"
    )
    return materialize_persistent(
        doc_stats.select(
            col("id").alias(id),
            col("size").alias("n_shingles"),
            coalesce("root", "id").alias("component_id"),
            coalesce("links", lit(0)).alias("n_links"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, *, id: str = "doc_id", text: str = "text", **options: int
) -> DataFrame:
    """Keep the lowest-ID row of each `similar_documents` component, and rows with a null ID."""
    components = similar_documents(docs, id=id, text=text, **options)
    duplicate_ids = components.where(col(id) != col("component_id")).select(id)
    return exclude_keys(deduplicate_by_id(docs, id, text), col(id), duplicate_ids)
