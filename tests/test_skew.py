import pytest
from pyspark.sql.functions import spark_partition_id

from chronoshelf.operators import skew
from chronoshelf.session import overriding
from tests.support.frames import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
)

FACTS = (
    [(1, n) for n in range(30)] + [(1, 0)] * 30 + [(None, 0)] * 40 + [(2, 0), (3, 0)]
)


def test_find_hot_keys_detects_frequent_keys_including_null(spark, split_hot_keys):
    hot_keys = skew.find_hot_keys(
        create_df(spark, "key BIGINT, fact INT", FACTS), ["key"]
    )
    assert hot_keys.table.count() == 2


def test_find_hot_keys_returns_none_for_uniform_distribution(spark):
    assert (
        skew.find_hot_keys(
            spark.range(500_000).selectExpr("id DIV 100 AS key"), ["key"]
        )
        is None
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join_with_different_key_types(
    spark, split_hot_keys, how
):
    facts_df = create_df(spark, "key BIGINT, fact INT", FACTS)
    lookup_df = create_df(
        spark, "key INT, label STRING", [(1, "hot"), (2, "cold"), (None, "never")]
    )
    salted_df = skew.lookup_join(facts_df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, facts_df.join(lookup_df, "key", how))


def test_broadcast_lookup_is_not_salted_or_shuffled(spark):
    facts_df = spark.range(300_000).selectExpr("id DIV 100000 AS key", "id AS fact")
    plan = get_physical_plan(
        skew.lookup_join(facts_df, spark.range(9).toDF("key"), ["key"], "left")
    )
    assert "_salt" not in plan and "Exchange hashpartitioning" not in plan


def test_small_key_set_prefilters_large_table_without_shuffle(spark):
    large_df = spark.range(5_000_000).selectExpr("id DIV 2 AS key")
    filtered_df = skew.prefilter_by_keys(
        large_df, create_df(spark, "key BIGINT", [(7,), (7,), (None,)]), ["key"]
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(filtered_df)
    assert_same_rows(filtered_df, [(7,), (7,)])
    assert skew.prefilter_by_keys(large_df, large_df, ["key"]) is large_df


def test_salted_join_preserves_map_columns(spark, split_hot_keys):
    facts_df = create_df(spark, "key BIGINT, fact INT", FACTS).selectExpr(
        "key", "map('n', fact) AS m"
    )
    joined_df = skew.lookup_join(
        facts_df, create_df(spark, "key BIGINT", [(1,)]), ["key"], "left_semi"
    )
    assert_same_rows(joined_df.select("key", "m.n"), FACTS[:60])


def test_salted_inner_join_matches_unsalted_join(spark, split_hot_keys):
    left_df = create_df(spark, "key BIGINT, a INT", FACTS)
    hot_key_rows = [(key, n) for key in (1, 2) for n in range(20)]
    right_df = create_df(spark, "key BIGINT, b INT", [*hot_key_rows, (3, 0)])
    assert_same_rows(
        skew.salted_inner_join(left_df, right_df, ["key"]),
        left_df.join(right_df, "key"),
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(300_000).selectExpr(
        "if(id < 100000, 0, id) AS key", "id AS fact"
    )
    lookup_df = spark.range(300_000).selectExpr("id AS key", "id AS label")
    with (
        overriding(spark, "spark.sql.shuffle.partitions", 16),
        overriding(spark, "spark.sql.adaptive.enabled", "false"),
        overriding(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        joined_df = skew.lookup_join(facts_df, lookup_df, ["key"], "inner")
        rows_per_partition = [
            count
            for _, count in collect_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(rows_per_partition) == 300_000 and max(rows_per_partition) < 40_000
