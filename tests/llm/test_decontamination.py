import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chronoshelf.llm import jobs, rows
from chronoshelf.llm.decontamination import (
    decontaminate,
    find_leaks,
    greedy_string_tiling,
)
from tests.llm import corpus
from tests.llm.corpus import TEXTS_SCHEMA, generate_text
from tests.support.frames import assert_same_rows, create_df, collect_rows

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
# The benchmark items are synthetic.
BENCHMARK_WORDS = [f"étude{i}" for i in range(20)]
BENCHMARK_TEXT = " ".join(BENCHMARK_WORDS)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_TEXT),
    (1, BENCHMARK_TEXT),
    (2, "one"),
    (3, None),
    (4, ""),
    (None, "q1 q2 q3 q4 q5"),
]


def part(start: int, end: int) -> str:
    return " ".join(BENCHMARK_WORDS[start:end])


CONTAMINATED_DOCS = [
    (100, f"{generate_text(1, 20_000)} {BENCHMARK_TEXT} and more"),
    (
        101,
        f"{part(14, 20)} then {part(0, 5)}\n{part(7, 14).upper().replace(' ', ', ')}!",
    ),
    (102, part(5, 15)),
    (102, part(5, 15)),
    (None, "Q1 Q2 Q3 Q4"),
]
CLEAN_DOCS = [
    (100, "the same id, but another text"),
    (103, f"{part(0, 9)} " * 5),
    (104, " and ".join(part(start, start + 3) for start in range(18))),
    *corpus.assign_doc_ids(corpus.EDGE_CASE_TEXTS),
]


def tile_brute_force(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    for length in range(len(item), min_match - 1, -1):
        for item_start in range(len(item) - length + 1):
            for doc_start in range(len(doc) - length + 1):
                span = item[item_start : item_start + length]
                if None not in span and span == doc[doc_start : doc_start + length]:
                    item[item_start : item_start + length] = doc[
                        doc_start : doc_start + length
                    ] = [None] * length
                    tiles.append((item_start, doc_start, length))
    return tiles


TOKEN_LIST_STRATEGY = st.lists(
    st.sampled_from([0, -(2**63), 2**61 - 1, None]), max_size=25
)


@settings(deadline=None)
@given(TOKEN_LIST_STRATEGY, TOKEN_LIST_STRATEGY, st.integers(1, 4))
def test_greedy_tiling_matches_brute_force_despite_hash_collisions(
    item, doc, min_match
):
    assert greedy_string_tiling(item, doc, min_match) == tile_brute_force(
        item, doc, min_match
    )


@pytest.mark.parametrize("block_bytes", [80, 1 << 20])
def test_finds_leaks_regardless_of_span_order_and_block_size(spark, block_bytes):
    docs = create_df(spark, TEXTS_SCHEMA, CONTAMINATED_DOCS + CLEAN_DOCS)
    items = create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    leaks = collect_rows(
        find_leaks(docs, items, block_bytes=block_bytes).drop("text_digest")
    )
    assert_same_rows(
        [
            (*leak, tuple(tuple(tile.values()) for tile in tiles))
            for *leak, tiles in leaks
        ],
        [
            (100, 1, 1.0, ((0, 20_000, 20),)),
            (101, 1, 0.9, ((7, 12, 7), (14, 0, 6), (0, 7, 5))),
            *[(102, 1, 0.5, ((5, 0, 10),))] * 2,
            (None, None, 0.8, ((0, 0, 4),)),
        ],
    )


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_drops_only_contaminated_rows(
    spark, split_hot_keys, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    docs = corpus.add_conflicting_columns(
        create_df(spark, TEXTS_SCHEMA, CONTAMINATED_DOCS + CLEAN_DOCS)
    )
    clean_df = decontaminate(docs, create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS))
    assert_same_rows(corpus.check_and_drop_conflicting_columns(clean_df), CLEAN_DOCS)


def test_decontaminate_handles_empty_inputs(spark):
    assert decontaminate(
        create_df(spark, TEXTS_SCHEMA, []),
        create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
    ).isEmpty()
    result = decontaminate(
        create_df(spark, TEXTS_SCHEMA, CONTAMINATED_DOCS),
        create_df(spark, BENCHMARK_SCHEMA, []),
    )
    assert_same_rows(result, CONTAMINATED_DOCS)


def test_job_reports_leak_status_for_every_document(spark, tmp_path):
    corpus.write_table(spark, tmp_path, "benchmark", BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    data_dir = corpus.write_documents(
        spark, tmp_path, [CONTAMINATED_DOCS[1], CLEAN_DOCS[1]]
    )
    expected = [(101, True, 1, 1, 0.9, 3), (103, False, 0, None, None, None)]
    assert_same_rows(jobs.detect_benchmark_leaks(spark, data_dir), expected)
