import math
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from chronoshelf.analytics import indexes, sketches
from chronoshelf.prices import CHANGE_SCHEMA
from tests.support.frames import assert_same_rows, create_df, collect_rows
from tests.support.job_runs import parametrize_job_runs


def truncate_to_month(ts):
    return ts.date().replace(day=1)


@parametrize_job_runs("approx_repriced_products")
def test_repriced_product_counts_are_within_five_percent(run):
    changes = [
        (name, ts)
        for _, name, _, ts, _ in run.input("price_changes")
        if name is not None
    ]
    first_day = min(ts for _, ts in changes).date()
    exact = defaultdict(set)
    for name, ts in changes:
        for period in [
            ("day", ts.date()),
            ("month", truncate_to_month(ts)),
            ("all", first_day),
        ]:
            exact[period].add(name)

    estimates = run.rows

    assert_same_rows([row[:2] for row in estimates], exact)
    for grain, start, estimate in estimates:
        assert abs(estimate - len(exact[grain, start])) <= 0.05 * len(
            exact[grain, start]
        )


def test_repriced_product_counts_are_within_five_percent_at_high_cardinality(spark):
    changes_df = spark.range(400_000).selectExpr(
        "string(id DIV 2) AS name",
        "make_timestamp_ntz(2025, 1 + id % 2, 1, 0, 0, 0) AS changed_at",
    )
    estimates = collect_rows(sketches.approx_count_repriced_products(changes_df))
    assert len(estimates) == 5 and all(
        abs(row[2] - 200_000) <= 10_000 for row in estimates
    )


def assert_lifetime_quantiles(result, history):
    exact = defaultdict(list)
    for *_, start, end in history:
        if start and end and start <= end and end.year < 2999:
            exact[truncate_to_month(start)].append((end - start).total_seconds())
    assert_same_rows(
        [row[:2] for row in result],
        [(m, len(lifetimes)) for m, lifetimes in exact.items()],
    )
    for month, count, *estimates in result:
        lifetimes = sorted(exact[month])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert lifetimes[min_rank - 1] <= estimate <= lifetimes[max_rank - 1]


@parametrize_job_runs("approx_version_lifetimes")
def test_lifetime_quantile_rank_error_is_within_half_a_percent(run):
    result = run.rows
    assert_lifetime_quantiles(result, run.input("price_history"))


def test_lifetime_quantiles_for_single_large_month(spark):
    history_df = spark.range(120_000).selectExpr(
        "TIMESTAMP_NTZ '2024-03-01' AS start_dt",
        "start_dt + INTERVAL 1 MILLISECOND * abs(hash(id)) AS end_dt",
    )
    assert_lifetime_quantiles(
        collect_rows(sketches.approx_lifetime_percentiles(history_df)),
        collect_rows(history_df),
    )


def assert_frequent_names(result, names):
    exact = Counter(name for name in names if name is not None)
    estimates = dict(collect_rows(result))
    total = exact.total()
    assert {name for name, count in exact.items() if count * 1000 >= total} <= set(
        estimates
    )
    for name, estimate in estimates.items():
        assert (
            exact[name] >= 0.0008 * total
            and abs(estimate - exact[name]) <= 0.0002 * total
        )


@parametrize_job_runs("approx_most_repriced")
def test_most_repriced(run):
    names = [change[1] for change in run.input("price_changes")]
    assert_frequent_names(run.rows, names)


def test_most_repriced_retains_heavy_hitters_followed_by_many_rare_names(spark):
    name_expr = "CASE WHEN id < 400 THEN '' WHEN id < 719 THEN 'just too rare' ELSE string(id) END"
    changes_df = spark.range(400_000).selectExpr(f"{name_expr} AS name")
    assert_frequent_names(
        sketches.find_most_repriced(changes_df),
        (name for (name,) in collect_rows(changes_df)),
    )


@parametrize_job_runs("price_index_product_adjusted")
def test_adjusted_index_matches_dense_least_squares_fit(run):
    log_prices = defaultdict(list)
    for _, name, price, ts, _ in set(run.input("price_changes")):
        if name is not None and (price or 0) > 0:
            log_prices[name, truncate_to_month(ts)].append(math.log(price))
    counts = Counter(month for _, month in log_prices)
    base_month = min(counts, key=lambda month: (-counts[month], month))
    terms = [
        *{name for name, _ in log_prices},
        *(month for month in counts if month != base_month),
    ]
    design_matrix = np.array(
        [[term in cell for term in terms] for cell in log_prices], float
    )
    effects = dict(
        zip(
            terms,
            np.linalg.lstsq(design_matrix, list(map(np.mean, log_prices.values())))[0],
        )
    )

    assert_same_rows(
        run.rows,
        [
            (month, count, 100 * math.exp(effects.get(month, 0)))
            for month, count in counts.items()
        ],
    )


def test_index_is_null_for_months_disconnected_from_base_month(spark):
    observations = [
        ("a", 10, 1),
        ("a", 20, 2),
        ("b", 500, 2),
        ("b", 250, 3),
        ("c", 1, 4),
        ("c", 2, 5),
    ]
    changes = [
        (seq, name, price, datetime(2025, month, 9))
        for seq, (name, price, month) in enumerate(observations)
    ]
    expected = [(1, 1, 50.0), (2, 2, 100.0), (3, 1, 50.0), (4, 1, None), (5, 1, None)]
    assert_same_rows(
        indexes.compute_time_product_dummy_index(
            create_df(spark, CHANGE_SCHEMA, changes)
        ),
        [(date(2025, month, 1), count, index) for month, count, index in expected],
    )


@pytest.mark.parametrize("linked, max_fetched", [(3000, 10_000), (4, 0)])
def test_index_handles_many_months_with_local_or_distributed_solver(
    spark, linked, max_fetched
):
    months = [datetime(1600 + n // 12, 1 + n % 12, 1) for n in range(linked + 3000)]
    prices = [100 + n % 7 for n in range(len(months))]
    observations = [
        (f"pair {n}", n + step) for n in range(linked - 1) for step in (0, 1)
    ]
    observations += [(f"alone {n}", n) for n in range(linked, len(months))]
    changes = [
        (seq, name, prices[n], months[n]) for seq, (name, n) in enumerate(observations)
    ]
    counts = Counter(n for _, n in observations)
    assert_same_rows(
        indexes.compute_time_product_dummy_index(
            create_df(spark, CHANGE_SCHEMA, changes), max_fetched
        ),
        [
            (
                month.date(),
                counts[n],
                100 * prices[n] / prices[1] if n < linked else None,
            )
            for n, month in enumerate(months)
        ],
    )
