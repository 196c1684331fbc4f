from collections import Counter, defaultdict
from datetime import datetime
from functools import partial
from itertools import pairwise, product
from random import Random

import pytest

from chronoshelf import plans
from chronoshelf.analytics import names
from chronoshelf.operators import skew
from chronoshelf.operators.components import components
from chronoshelf.operators.typos import find_one_edit_matches
from chronoshelf.prices import CHANGE_SCHEMA
from chronoshelf.schemas import PRICE_HISTORY_SCHEMA, PRODUCTS_SCHEMA
from tests.support.frames import (
    OPEN_END_DT,
    SECOND,
    assert_same_rows,
    create_df,
    get_physical_plan,
)
from tests.support.job_runs import parametrize_job_runs
from tests.support.one_by_one import is_one_edit_apart


def match_names_brute_force(input_names, known_names):
    for name in input_names:
        matches = [
            candidate for candidate in known_names if is_one_edit_apart(name, candidate)
        ]
        yield name, len(matches), min(matches, default=None)


def test_one_edit_matches_agree_with_brute_force(spark):
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("aя😀", repeat=length)
    ]
    Random(2).shuffle(texts)
    input_names = [*texts[::2], "ab" * 2000 + "c"]
    known_names = [*texts[1::2], "ab" * 2000 + "d"]
    dfs = (
        create_df(spark, "text STRING", zip(values))
        for values in (input_names, known_names)
    )
    expected = [
        row for row in match_names_brute_force(input_names, known_names) if row[1]
    ]
    assert_same_rows(find_one_edit_matches(*dfs), expected)


def test_one_edit_matching_repartitions_large_inputs(spark, monkeypatch):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 3)
    input_df = create_df(spark, "text STRING", zip(["cofee", "tee", "milk"]))
    matches_df = find_one_edit_matches(
        input_df, create_df(spark, "text STRING", zip(["coffee", "tea"]))
    )
    assert "REPARTITION_BY_NUM" in get_physical_plan(matches_df)
    assert_same_rows(matches_df, [("cofee", 1, "coffee"), ("tee", 1, "tea")])


def test_long_repetitive_names_match_in_linear_time(spark):
    half = "a" * 100_000
    input_df = create_df(spark, "text STRING", [(half + half,)])
    known_df = create_df(
        spark, "text STRING", [(half + "b" + half[1:],), (half + "a" + half,), (half,)]
    )
    assert_same_rows(
        find_one_edit_matches(input_df, known_df).select("matches"), [(2,)]
    )


@parametrize_job_runs("unknown_name_matches")
def test_unknown_name_matches(run):
    titles = {title for _, _, title, _ in run.input("products")} - {None}
    unknown_names = (
        {change[1] for change in run.input("price_changes")} - titles - {None, ""}
    )
    result = run.rows
    assert_same_rows(result, match_names_brute_force(unknown_names, titles))


@pytest.mark.parametrize("max_links_in_task", [10, 10_000])
def test_connected_components_of_path_star_and_cycle_graphs(
    spark, split_hot_keys, max_links_in_task
):
    path_nodes = Random(4).sample(range(80), 80)
    edges = [
        *pairwise(path_nodes),
        *((200, leaf) for leaf in range(100, 200)),
        (-1, -2),
        (-2, -1),
    ]
    edges += [(300, 300), (301, None)]
    expected = [(node, 0, 80) for node in path_nodes] + [
        (node, 100, 101) for node in range(100, 201)
    ]
    expected += [(-1, -2, 2), (-2, -2, 2)]
    assert_same_rows(
        components(create_df(spark, "a INT, b INT", edges), max_links_in_task), expected
    )


def test_merge_combines_name_variants_and_keeps_similar_products_separate(spark):
    def january(day):
        return datetime(2024, 1, day)

    titles = [
        (1, "Kettle K-1"),
        (1, "Kettle K-1 v2"),
        (2, "Kettle K-2"),
        (0, "Jam"),
        (0, "Tea"),
    ]
    products_df = create_df(
        spark,
        PRODUCTS_SCHEMA,
        [(product_id, 1, title, 1) for product_id, title in titles],
    )
    versions = [
        ("Kettle K-1", 10, january(1), OPEN_END_DT),
        ("Kettle K-2", 70, january(1), january(9)),
    ]
    input_names = [
        "Kettle K-1",
        " kettle  k-1",
        "KETLE K-1",
        "Kettle K-1 v2",
        "Kettle K-3",
        "Jam",
        "Tea",
    ]
    changes = [
        (n, name, 10 + n, january(1 + n) - SECOND)
        for n, name in enumerate(input_names, start=1)
    ]

    merged_df = names.merge_product_histories(
        create_df(spark, PRICE_HISTORY_SCHEMA, versions * 2),
        create_df(spark, CHANGE_SCHEMA, changes * 2),
        products_df,
    )

    assert_same_rows(
        merged_df.select("product", "version_no", "price", "end_dt"),
        [
            *(("Kettle K-1", n + 1, 10 + n, january(n + 2) - SECOND) for n in range(4)),
            ("Kettle K-1", 5, 14, OPEN_END_DT),
            ("Kettle K-2", 1, 70, january(9)),
            ("Kettle K-3", 1, 15, OPEN_END_DT),
            ("Jam", 1, 16, OPEN_END_DT),
            ("Tea", 1, 17, OPEN_END_DT),
        ],
    )


def test_merge_separates_names_differing_by_digit_and_preserves_open_price(spark):
    january, february, march = (datetime(2024, month, 1) for month in (1, 2, 3))
    versions = [
        ("Kettle K-1", 10, january, OPEN_END_DT),
        ("Tea", 5, january, OPEN_END_DT),
        ("tea", 4, february, march),
    ]
    merged_df = names.merge_product_histories(
        create_df(spark, PRICE_HISTORY_SCHEMA, versions),
        create_df(spark, CHANGE_SCHEMA, [(1, "Kettle K-2", 901, february)]),
        create_df(spark, PRODUCTS_SCHEMA, [(1, 1, "Kettle K-1", 10)]),
    )
    assert_same_rows(
        merged_df.drop("name"),
        [
            ("Kettle K-1", 1, 10, january, OPEN_END_DT),
            ("Kettle K-2", 1, 901, february + SECOND, OPEN_END_DT),
            ("Tea", 1, 5, january, february - SECOND),
            ("Tea", 2, 4, february, march),
            ("Tea", 3, 5, march + SECOND, OPEN_END_DT),
        ],
    )


@parametrize_job_runs(
    "product_identity_groups", "price_history_join_split_names", on=("sample",)
)
def test_groups_are_unchanged_with_fully_distributed_components(
    spark, run, monkeypatch
):
    monkeypatch.setattr(names, "components", partial(components, max_links_in_task=0))
    assert_same_rows(plans.jobs()[run.job](spark, run.data_dir), run.rows)


@parametrize_job_runs("price_history_join_split_names")
def test_merged_histories_preserve_all_versions_without_gaps_or_overlaps(run):
    existing_versions = {
        v for v in run.input("price_history") if None not in (v[0], v[2])
    }
    changes = {change for change in run.input("price_changes") if change[1] is not None}
    histories, product_by_name = defaultdict(list), {}
    for product_name, version_no, name, price, *bounds in run.rows:
        assert product_by_name.setdefault(name, product_name) == product_name
        histories[product_name].append(
            (version_no, name, price, *map(datetime.fromisoformat, bounds))
        )

    assert len(histories) < len(product_by_name)
    input_versions = [
        *existing_versions,
        *((c[1], c[2], c[3] + SECOND, OPEN_END_DT) for c in changes),
    ]
    unmatched_counts = Counter(version[:3] for version in input_versions)
    open_prices = {
        version[:2] for version in input_versions if version[3] == OPEN_END_DT
    }
    assert all(
        max(histories[product_by_name[name]])[4] >= OPEN_END_DT
        for name, _ in open_prices
    )
    for history in map(sorted, histories.values()):
        assert [version[0] for version in history] == list(range(1, len(history) + 1))
        if history[-1][1:4] not in unmatched_counts:
            _, name, price, start, _ = history.pop()
            assert (name, price) in open_prices and start == max(
                history[-1][3], history[-1][4] + SECOND
            )
        unmatched_counts.subtract(version[1:4] for version in history)
        assert all(
            earlier[4] + SECOND == later[3] for earlier, later in pairwise(history)
        )
    assert not any(unmatched_counts.values())
