import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from chronoshelf.llm import jobs, mixing
from chronoshelf.llm.words import word_count
from tests.llm import corpus
from tests.support.frames import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
)

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def test_targets_are_proportional_to_weights_up_to_cap(spark, tmp_path, either_plan):
    doc_counts = {"a": 1500, "B": 20, "é": 700, "😀": 260, "￮": 900, None: 400}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * (5 + doc_id % 11), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1 - i, text, "odd") for i, text in enumerate(corpus.EDGE_CASE_TEXTS)]
    rows += [(-100, None, "wordless")]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(corpus.words_of(text))
    targets = compute_expected_targets(sizes)

    result = collect_rows(
        jobs.mix_sources(spark, corpus.write_documents(spark, tmp_path, rows))
    )

    assert_same_rows(
        [row[:4] for row in result],
        [
            (doc_id, len(corpus.words_of(text)), sizes[s], float(targets[s]))
            for doc_id, text, s in rows
        ],
    )
    sampled_words = Counter()
    for _, size, source_size, target, num_words, source, copies in result:
        rate = target / source_size if source_size else 0
        assert (
            math.floor(rate) <= copies <= min(3, math.ceil(rate))
            and num_words == copies * size
        )
        sampled_words[source] += num_words
    assert all(
        sampled_words[source] == pytest.approx(targets[source], rel=0.1)
        for source in doc_counts
    )


def test_mix_replicates_full_rows_regardless_of_partitioning(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, None, "x"), (2, "c", "unweighted")]
    rows += [(doc_id, "d", None) for doc_id in range(10, 17)]
    docs = corpus.add_conflicting_columns(create_df(spark, SCHEMA, rows)).withColumn(
        "copies", lit(9)
    )
    weights = create_df(
        spark, "source STRING, weight INT", [("x", 1), ("x", 1), (None, 1)]
    )

    def mix(docs):
        return mixing.repeat(mixing.allocate_copies(docs, weights, word_count("text")))

    mixed_df = mix(docs)
    assert "Python" not in get_physical_plan(mixed_df)
    result = corpus.check_and_drop_conflicting_columns(mixed_df)
    assert_same_rows(
        [(*row[:3], row[-1]) for row in result if row[2]],
        [(*row, copy_index) for row in rows[:3] for copy_index in (0, 1)],
    )
    assert_same_rows(
        corpus.check_and_drop_conflicting_columns(mix(docs.repartition(3))), result
    )


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert jobs.mix_sources(
        spark, corpus.write_documents(spark, tmp_path, [])
    ).isEmpty()
