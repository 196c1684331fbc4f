from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chronoshelf.llm.parcels import PARCEL_SCHEMA, ParcelCodec
from chronoshelf.llm.union_find import find_roots
from chronoshelf.llm.words import Words
from tests.llm.corpus import find_connected_components, words_of
from tests.support.frames import assert_same_rows, create_df


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00é😀 \n\x0b\x1c ", max_size=40), max_size=8),
    st.integers(1, 5),
)
def test_ngram_hashes_match_iff_words_match(texts, width):
    expected = [
        (text_index, tuple(words[start : start + width]))
        for text_index, words in enumerate(map(words_of, texts))
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    sliced = pa.array(["not part of the slice", *texts])[1:]
    text_indices, _, hashes = Words.of(sliced).windows(width, whole_if_shorter=True)
    ngrams = [ngram for _, ngram in expected]
    assert text_indices.tolist() == [text_index for text_index, _ in expected]
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_multi_stage_shuffle_routes_records_to_target_partition(spark):
    codec = ParcelCodec({"value": "i8"}, parts=11, fan_out=3)

    def pack_batches(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            yield codec.pack(values % 11, value=values)

    def sum_partition(key, parcels):
        total = np.sum(codec.unpack(parcels)["value"])
        return pa.table({"part": [key[0].as_py()], "total": [total]})

    grouped = codec.by_part(spark.range(1000).mapInArrow(pack_batches, PARCEL_SCHEMA))
    totals = grouped.applyInArrow(sum_partition, "part BIGINT, total BIGINT")
    assert_same_rows(
        totals,
        [(partition, sum(range(partition, 1000, 11))) for partition in range(11)],
    )


def test_union_find_resolves_chain_and_star_graphs(spark, split_hot_keys):
    chain = Random(1).sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 90)),
        (7, 7),
        (200, 201),
    ]
    expected_roots = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = find_roots(
        create_df(spark, "x BIGINT, y BIGINT", [*edges, *edges, (300, None)])
    )
    assert_same_rows(
        roots, [(node, root) for node, root in expected_roots.items() if node != root]
    )
