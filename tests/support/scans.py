"""Helpers that count scanned, broadcast and shuffled rows using Spark SQL metrics."""

from collections.abc import Callable


def count_scanned_rows(
    spark, action: Callable[[], object], path_filter: str = ""
) -> int:
    """Count the rows output by an action's Parquet scans of paths containing `path_filter`."""
    return _sum_plan_metric(spark, action, "Scan parquet", path_filter)


def count_broadcast_rows(spark, action: Callable[[], object]) -> int:
    """Count the rows that an action collects on the driver and broadcasts to executors."""
    return _sum_plan_metric(spark, action, "BroadcastExchange")


def count_shuffled_rows_by_key(spark, action: Callable[[], object], by: str) -> int:
    """Count the rows an action writes to shuffles whose first hash partitioning key is `by`."""
    partitioning = f"hashpartitioning({by}#"
    return _sum_plan_metric(
        spark, action, "Exchange", partitioning, "shuffle records written"
    )


def count_all_shuffled_rows(spark, action: Callable[[], object]) -> int:
    """Count the rows an action writes to all shuffles, regardless of partitioning key."""
    return _sum_plan_metric(
        spark, action, "Exchange", counter="shuffle records written"
    )


def _sum_plan_metric(
    spark,
    action: Callable[[], object],
    node_prefix: str,
    desc_filter: str = "",
    counter: str = "number of output rows",
) -> int:
    store = spark._jsparkSession.sharedState().statusStore()
    bus = spark._jsc.sc().listenerBus()

    def get_latest_execution_id() -> int:
        bus.waitUntilEmpty()
        return store.executionsList(store.executionsCount() - 1, 1).head().executionId()

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    spark.range(1).count()
    baseline_id = get_latest_execution_id()
    action()
    # Deduplicate by accumulator ID: a cached scan appears in the plan of every query that uses it.
    counts = {}
    for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1):
        metric_values = dict(
            entry.split(" -> ", 1)
            for entry in store.executionMetrics(execution_id).mkString("\0").split("\0")
            if entry
        )
        for node in to_list(store.planGraph(execution_id).allNodes()):
            if node.name().startswith(node_prefix) and desc_filter in node.desc():
                for metric in to_list(node.metrics()):
                    accumulator_id = str(metric.accumulatorId())
                    if metric.name() == counter and accumulator_id in metric_values:
                        counts[accumulator_id] = int(
                            metric_values[accumulator_id].replace(",", "")
                        )
    return sum(counts.values())
