"""Build and update SCD2 history from change logs. See `Dimension` for the versioning rules.

Each function processes a log in bulk, with the same result as applying its changes sequentially.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from chronoshelf.functions.instants import (
    OPEN_END_TIMESTAMP,
    timestamp_lit,
    seconds_interval,
    format_timestamp,
)
from chronoshelf.functions.keys import holds
from chronoshelf.operators.dimension import Dimension
from chronoshelf.operators.skew import lookup_join
from chronoshelf.operators.timeline import (
    WindowMeasure,
    Timeline,
    following,
    previous,
    rows_before,
)
from chronoshelf.workspace import materialize

NEXT_CHANGE_COLUMN = "next_change_at"


def build_change_timeline(
    changes: DataFrame,
    dim: Dimension,
    *,
    changed_only: bool = False,
    drawn_from: Sequence[DataFrame] = (),
) -> Timeline:
    """Order the changes for each key. With `changed_only`, drop those that alter no attribute."""
    timeline = Timeline.of(
        changes,
        dim.keys,
        dim.change_order,
        drop_copies=dim.redelivered,
        drawn_from=drawn_from,
    )
    if not changed_only:
        return timeline
    is_unchanged = dim.has_key() & col("_before").eqNullSafe(struct(*dim.attributes))
    return timeline.annotate(_before=previous(*dim.attributes)).where(~is_unchanged)


def link(timeline: Timeline, dim: Dimension, **measures: WindowMeasure) -> DataFrame:
    """Add `next_change_at` to each change: the timestamp of its key's next change, or null."""
    next_change = when(dim.has_key(), col(NEXT_CHANGE_COLUMN)[dim.changed_at])
    annotated = timeline.annotate(
        **{NEXT_CHANGE_COLUMN: following(dim.changed_at)}, **measures
    )
    return annotated.rows().withColumn(NEXT_CHANGE_COLUMN, next_change)


def with_validity_bounds(linked_changes: DataFrame, dim: Dimension) -> DataFrame:
    """Convert the output of `link` to versions with start and end timestamps."""
    start = col(dim.changed_at) + seconds_interval(1)
    end = coalesce(NEXT_CHANGE_COLUMN, timestamp_lit(OPEN_END_TIMESTAMP))
    return linked_changes.withColumns({dim.start: start, dim.end: end}).drop(
        NEXT_CHANGE_COLUMN
    )


def build_history(
    changes: DataFrame,
    dim: Dimension,
    *,
    changed_only: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Build an SCD2 history from a change log alone, preserving the log's other columns.

    `numbered` adds `version_no`, a 1-based version number per key.
    """
    timeline = build_change_timeline(changes, dim, changed_only=changed_only)
    if numbered:
        linked_changes = link(timeline, dim, version_no=rows_before())
        linked_changes = linked_changes.withColumn("version_no", col("version_no") + 1)
    else:
        linked_changes = link(timeline, dim)
    return with_validity_bounds(linked_changes, dim).drop("_before")


def _with_effect(versions: DataFrame, dim: Dimension, effect: Column) -> DataFrame:
    return versions.select(*dim.columns, effect.alias("effect"))


def _close_open_versions(
    history: DataFrame, expirations: DataFrame, dim: Dimension
) -> DataFrame:
    """Close open versions per `expirations` (keys, `_at`, `_effect`).

    Versions that are already closed are not shuffled.
    """
    joined = lookup_join(history.where(dim.is_open()), expirations, dim.keys, "left")
    updated = joined.withColumn(dim.end, coalesce("_at", dim.end))
    return _with_effect(updated, dim, coalesce("_effect", lit("kept"))).unionByName(
        _with_effect(history.where(~dim.is_open()), dim, lit("kept"))
    )


def _open(updates: DataFrame, dim: Dimension, at: str) -> DataFrame:
    bounds = {
        dim.start: timestamp_lit(at) + seconds_interval(1),
        dim.end: timestamp_lit(OPEN_END_TIMESTAMP),
    }
    return _with_effect(updates.withColumns(bounds), dim, lit("opened"))


def apply(history: DataFrame, changes: DataFrame, dim: Dimension) -> DataFrame:
    """Apply a change log to the history and add `effect`: kept, closed or opened.

    Every change creates a version, even if its attributes are unchanged. Changes are assumed to be
    newer than the history; use `split_late_changes` to find those that are not.
    """
    expirations = changes.groupBy(*dim.keys).agg(
        F.min(dim.changed_at).alias("_at"), lit("closed").alias("_effect")
    )
    new_versions = _with_effect(build_history(changes, dim), dim, lit("opened"))
    return _close_open_versions(history, expirations, dim).unionByName(new_versions)


def upsert_at(
    history: DataFrame, updates: DataFrame, dim: Dimension, at: str
) -> DataFrame:
    """Like `apply`, but for one change per key, all with the timestamp `at`."""
    expirations = updates.select(
        *dim.keys, timestamp_lit(at).alias("_at"), lit("closed").alias("_effect")
    )
    return _close_open_versions(history, expirations, dim).unionByName(
        _open(updates, dim, at)
    )


def merge_snapshot(
    history: DataFrame, snapshot: DataFrame, dim: Dimension, at: str
) -> DataFrame:
    """Sync the open versions with a full snapshot that has one row per key.

    A key whose only open version already matches the snapshot is left unchanged, so the merge is
    idempotent. Keys missing from the snapshot are closed with the effect `retired`.
    """
    attributes = struct(*dim.attributes)
    current_state = (
        history.where(dim.is_open() & dim.has_key())
        .groupBy(*dim.keys)
        .agg(
            count("*").alias("_open"),
            struct(*(F.max(name).alias(name) for name in dim.attributes)).alias(
                "_stored"
            ),
        )
    )
    in_snapshot = col("_listed").isNotNull()
    is_unchanged = in_snapshot & (col("_open") == 1) & (col("_stored") == attributes)
    differences = (
        snapshot.withColumn("_listed", lit(True))
        .join(current_state, list(dim.keys), "full")
        .where(~holds(is_unchanged))
    )
    effect = when(in_snapshot, "closed").otherwise("retired")
    expirations = differences.select(
        *dim.keys, timestamp_lit(at).alias("_at"), effect.alias("_effect")
    )
    return _close_open_versions(history, expirations, dim).unionByName(
        _open(differences.where(in_snapshot), dim, at)
    )


def split_late_changes(
    history: DataFrame, changes: DataFrame, dim: Dimension
) -> tuple[DataFrame, DataFrame]:
    """Split changes into on-time and late-arriving.

    A change is late if it is older than the change that created an open version of its key. Only
    changes that predate the latest open version across all keys can be late. These are usually
    few, and the rest bypass the join.
    """
    open_versions = history.where(dim.is_open())
    version_start = col(dim.changed_at) + seconds_interval(1)
    high_watermark = open_versions.agg(format_timestamp(F.max(dim.start))).first()[0]
    may_be_late = holds(version_start < timestamp_lit(high_watermark))
    latest_starts = open_versions.groupBy(*dim.keys).agg(
        F.max(dim.start).alias("_newest")
    )
    candidates = materialize(
        lookup_join(changes.where(may_be_late), latest_starts, dim.keys, "left")
    )
    is_late = holds(version_start < col("_newest"))
    on_time = changes.where(~may_be_late).unionByName(
        candidates.where(~is_late).drop("_newest")
    )
    return on_time, candidates.where(is_late).select(changes.columns)


def backfill(history: DataFrame, changes: DataFrame, dim: Dimension) -> DataFrame:
    """Insert a version for each change at its effective time, with `added` set to true.

    End timestamps are recomputed for every affected key, so each version ends one second before
    the next starts. Other keys, and versions with a null start, are unchanged.
    """
    changes = changes.select(*dim.keys, *dim.attributes, dim.changed_at, *dim.tiebreak)
    new_versions = dim.once_each(changes).withColumns(
        {dim.start: col(dim.changed_at) + seconds_interval(1), "added": lit(True)}
    )
    affected_keys = changes.select(*dim.keys, lit(True).alias("_gains")).distinct()
    existing_versions = lookup_join(
        history, affected_keys, dim.keys, "left"
    ).withColumn("added", lit(False))
    is_affected = col("_gains").isNotNull() & col(dim.start).isNotNull()

    affected_versions = existing_versions.where(is_affected).unionByName(
        new_versions, allowMissingColumns=True
    )
    order_by = [dim.start, "added", *dim.tiebreak, dim.end, *dim.attributes]
    next_start = when(dim.has_key(), col("_next")[dim.start])
    rebuilt_versions = (
        Timeline.of(
            affected_versions, dim.keys, order_by, drawn_from=[history, changes]
        )
        .annotate(_next=following(dim.start))
        .rows()
        .withColumn(
            dim.end,
            coalesce(
                next_start - seconds_interval(1), timestamp_lit(OPEN_END_TIMESTAMP)
            ),
        )
    )
    output_cols = [*dim.columns, "added"]
    return rebuilt_versions.select(output_cols).unionByName(
        existing_versions.where(~is_affected).select(output_cols)
    )
