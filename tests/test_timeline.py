from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id, xxhash64

from chronoshelf.operators import skew, timeline
from chronoshelf.operators.medians import compute_medians
from chronoshelf.operators.timeline import Timeline
from chronoshelf.session import overriding
from tests.support.frames import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
)

SCHEMA = "key STRING, at INT, value INT"


def build_ordered_groups():
    """Return each key's rows sorted by time, nulls last. One of the two hot keys is null."""
    rng = Random(3)
    rows_per_key = {"hot": 90, None: 70, "warm": 9, "single": 1}
    return [
        [
            (key, at, rng.choice([None, None, *range(6)]))
            for at in [*range(row_count - 1), None]
        ]
        for key, row_count in rows_per_key.items()
    ]


def compute_expected_metrics(group):
    values = [value for _, _, value in group]
    non_null_values = [value for value in values if value is not None]
    for index, row in enumerate(group):
        preceding = [value for value in values[:index] if value is not None]
        following = [value for value in values[index + 1 :] if value is not None]
        yield (
            *row,
            index,
            values[index - 1] if index else -1,
            values[index + 1] if index + 1 < len(group) else -1,
            preceding[-1] if preceding else None,
            following[0] if following else None,
            min(preceding, default=None),
            min(following, default=None),
            max(preceding, default=None),
            max(non_null_values, default=None),
            sum(preceding),
            sum(non_null_values) if non_null_values else None,
        )


def test_window_metrics_match_reference_implementation(spark, either_plan):
    groups = build_ordered_groups()
    rows = [row for group in groups for row in group] * 2
    value_col = col("value")
    result_df = (
        Timeline.of(create_df(spark, SCHEMA, rows), ["key"], ["at"], drop_copies=True)
        .annotate(
            number=timeline.rows_before(),
            previous=timeline.previous("value"),
            following=timeline.following("value"),
            last_before=timeline.last_before(value_col),
            first_after=timeline.first_after(value_col),
            min_before=timeline.min_before(value_col),
            min_after=timeline.min_after(value_col),
            max_before=timeline.max_before(value_col),
            max_of_key=timeline.max_per_key(value_col),
            sum_before=timeline.sum_before(value_col),
            sum_of_key=timeline.sum_per_key(value_col),
        )
        .rows()
        .withColumn("previous", expr("if(previous IS NULL, -1, previous.value)"))
        .withColumn("following", expr("if(following IS NULL, -1, following.value)"))
    )
    assert_same_rows(
        result_df, [row for group in groups for row in compute_expected_metrics(group)]
    )


def test_annotate_skips_filtered_rows_across_empty_slices(spark, either_plan):
    df = create_df(spark, SCHEMA, [("hot", at, at) for at in range(100)])
    result_df = (
        Timeline.of(df, ["key"], ["at"])
        .annotate(number=timeline.rows_before())
        .where(col("number").isin(0, 1, 50, 99))
        .annotate(next=timeline.following("value"))
        .rows()
    )
    assert_same_rows(
        result_df.select("at", "next.value"), [(0, 1), (1, 50), (50, 99), (99, None)]
    )


def test_duplicate_rows_get_distinct_row_numbers(spark, either_plan):
    df = create_df(spark, SCHEMA, [("hot", 1, 1)] * 99 + [("hot", 0, 0)])
    result_df = (
        Timeline.of(df, ["key"], ["at"]).annotate(number=timeline.rows_before()).rows()
    )
    assert_same_rows(
        result_df.select("at", "number"), [(min(n, 1), n) for n in range(100)]
    )


def test_plan_has_one_shuffle_and_one_sort_without_hot_keys(spark):
    events = Timeline.of(
        create_df(spark, SCHEMA, [("a", 1, 1)]), ["key"], ["at"], drop_copies=True
    )
    events = events.annotate(a=timeline.previous("value")).annotate(
        b=timeline.following("value")
    )
    plan = get_physical_plan(events.rows())
    assert (plan.count("Exchange "), plan.count("Sort ")) == (1, 1)


@pytest.mark.parametrize("hot_position", ["id", "0L"], ids=["different rows", "copies"])
def test_hot_key_is_split_across_partitions_by_default(spark, hot_position):
    skewed_df = spark.range(300_000).selectExpr(
        "if(id < 100000, -1, id) AS key", f"if(id < 100000, {hot_position}, id) AS at"
    )
    with (
        overriding(spark, "spark.sql.shuffle.partitions", 16),
        overriding(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        numbered_df = (
            Timeline.of(skewed_df, ["key"], ["at"])
            .annotate(n=timeline.rows_before())
            .rows()
        )
        partition_stats = collect_rows(
            numbered_df.groupBy(spark_partition_id()).agg(count("*"), F.max("n"))
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 40_000
    assert max(max_row_number for _, _, max_row_number in partition_stats) == 99_999


def test_handles_thousands_of_slices_without_whole_stage_codegen(spark, split_hot_keys):
    df = spark.range(30_000).selectExpr("id DIV 20000 AS key", "id AS at")
    with overriding(spark, "spark.sql.shuffle.partitions", 8192):
        events = Timeline.of(df, ["key"], ["at"])
    with overriding(spark, "spark.sql.codegen.wholeStage", "false"):
        numbered_df = events.annotate(number=timeline.rows_before()).rows()
        assert numbered_df.where("number = at - key * 20000").count() == 30_000


def test_weighted_medians(spark, either_plan):
    groups = {
        "odd": [1, 2, 2, 9, 9],
        "even": [1, 1, 4, 4],
        "hot": [*range(40), 2**31 - 1],
    }
    rows = [
        (key, *pair)
        for key, values in groups.items()
        for pair in Counter(values).items()
    ]
    histogram_df = create_df(spark, "key STRING, value INT, copies INT", rows)
    result_df = compute_medians(histogram_df, ["key"], "value", weight=col("copies"))
    assert_same_rows(result_df, [("odd", 2.0, 5), ("even", 2.5, 4), ("hot", 20.0, 41)])


def test_window_metrics_share_one_sort_when_ordering_by_expressions(spark):
    df = create_df(spark, SCHEMA, [("a", 1, 5), ("a", 2, 6), ("a", 2, 6)])
    events = Timeline.of(df, ["key"], [-col("at"), xxhash64("value")], drop_copies=True)
    result_df = events.annotate(
        n=timeline.rows_before(), low=timeline.min_before(col("value"))
    ).rows()
    assert get_physical_plan(result_df).count("Sort [") == 1
    assert_same_rows(result_df, [("a", 2, 6, 0, None), ("a", 1, 5, 1, 6)])


def test_large_input_uses_more_partitions_than_session_default(spark, monkeypatch):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 10)
    rows = [(str(n // 2), n % 2, n) for n in range(200)]
    events = Timeline.of(
        create_df(spark, SCHEMA, rows), ["key"], ["at"], count=len(rows)
    )
    result_df = events.annotate(n=timeline.rows_before()).rows()
    assert result_df.rdd.getNumPartitions() == 20
    assert_same_rows(result_df, [(*row, row[1]) for row in rows])
