"""Running totals and lag/lead values over window partitions that are too large for a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    count,
    desc,
    desc_nulls_last,
    explode,
    first,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    shiftright,
    struct,
    when,
)

from metricloom.functions import ColumnOrName, as_column
from metricloom.functions.times import MINUTE, floor_time
from metricloom.operators.skew import lookup

FIRST = Window.unboundedPreceding
LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowMeasure:
    """An aggregation of `value` from one end of a window partition to `reach` rows past the current row.

    `fold` is the window aggregate. `condense` pre-aggregates a whole slice, given the value and its position.
    """

    value: Column
    fold: Callable[[str], Column]
    condense: Callable[[str, Column], Column]
    reach: int = 0
    backward: bool = False


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the cumulative sum up to and including each row."""
    return WindowMeasure(as_column(value), F.sum, lambda name, _: F.sum(name))


def overall_sum(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the sum over all rows with the same key."""
    return WindowMeasure(
        as_column(value), F.sum, lambda name, _: F.sum(name), reach=LAST
    )


def overall_max(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the maximum over all rows with the same key."""
    return WindowMeasure(
        as_column(value), F.max, lambda name, _: F.max(name), reach=LAST
    )


def previous_non_null(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the nearest non-null value before each row."""
    return WindowMeasure(
        as_column(value),
        _last_non_null,
        lambda name, position: max_by(name, _position_if_not_null(name, position)),
        reach=-1,
    )


def next_non_null(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the nearest non-null value after each row."""
    return WindowMeasure(
        as_column(value),
        _last_non_null,
        lambda name, position: min_by(name, _position_if_not_null(name, position)),
        reach=-1,
        backward=True,
    )


def snapshot_slices() -> Column:
    """Bucket reports into slices of 1,024 consecutive snapshot IDs."""
    return shiftright("snapshot_id", 10)


def time_slices(timestamp: ColumnOrName) -> Column:
    return floor_time(timestamp, 5 * MINUTE)


def with_window_measures(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    slice_expr: Column | None,
    **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, computed over each key's rows sorted ascending by `order_by`.

    A window partitioned only by key would sort a hot key in one task. To avoid that skew, `slice_expr`,
    which must be non-decreasing in the sort order, splits each key's rows into slices sorted by separate
    tasks. Each slice is first pre-aggregated to one row. A window over those few rows computes the
    aggregate each slice needs from across slices, which is prepended to the slice as a seed row.
    Pass None as `slice_expr` for keys known to be small.
    """
    df = df.withColumns({name: measure.value for name, measure in measures.items()})
    if slice_expr is None:
        return df.withColumns(
            {
                name: measure.fold(name).over(
                    _build_window_spec(measure, key, order_by, measure.reach)
                )
                for name, measure in measures.items()
            }
        )

    df = df.withColumn("_slice", slice_expr)
    sliced_key = [*key, "_slice"]
    position = struct(*order_by)
    across_slices, within_slice = {}, {}
    for name, measure in measures.items():
        is_unbounded = measure.reach == LAST
        across_slices[name] = measure.fold(name).over(
            _build_window_spec(measure, key, ["_slice"], LAST if is_unbounded else -1)
        )
        seeded_window = _build_window_spec(
            measure,
            sliced_key,
            order_by,
            0 if is_unbounded else measure.reach,
            desc_nulls_last("_seed"),
        )
        within_slice[name] = (first(name) if is_unbounded else measure.fold(name)).over(
            seeded_window
        )
    seeds = (
        df.groupBy(*sliced_key)
        .agg(
            *(
                measure.condense(name, position).alias(name)
                for name, measure in measures.items()
            )
        )
        .withColumns({**across_slices, "_seed": lit(True)})
    )
    return (
        df.unionByName(seeds, allowMissingColumns=True)
        .withColumns(within_slice)
        .filter("_seed IS NULL")
        .drop("_seed", "_slice")
    )


def forward_fill(
    changes: DataFrame,
    group_key: Sequence[str],
    item_key: Sequence[str],
    step_column: str,
) -> DataFrame:
    """Forward-fill each item's row across the later steps of its group until the item changes again.

    `changes` has one row per group, item and step (the time bucket in `step_column`). A group's steps are
    those at which any of its items changed; `step_no` numbers them from 1. Both windows hold one row per
    time bucket, so their size scales with the length of the history rather than the data volume.
    """
    step_window = Window.partitionBy(*group_key).orderBy(step_column)
    steps = (
        changes.select(*group_key, step_column)
        .distinct()
        .withColumns(
            {
                "step_no": count("*").over(step_window.rowsBetween(FIRST, 0)),
                "_steps": count("*").over(step_window.rowsBetween(FIRST, LAST)),
            }
        )
    )
    next_change = lead("step_no").over(
        Window.partitionBy(*group_key, *item_key).orderBy(step_column)
    )
    filled = (
        lookup(changes, steps, [*group_key, step_column])
        .withColumn("_until", coalesce(next_change - 1, "_steps"))
        .withColumn("step_no", explode(sequence("step_no", "_until")))
        .drop(step_column, "_until", "_steps")
    )
    return lookup(filled, steps.drop("_steps"), [*group_key, "step_no"])


def _build_window_spec(
    measure: WindowMeasure,
    key: Sequence[str],
    order_by: Sequence[str],
    frame_end: int,
    *leading_order: Column
) -> WindowSpec:
    direction = desc if measure.backward else asc
    return (
        Window.partitionBy(*key)
        .orderBy(*leading_order, *map(direction, order_by))
        .rowsBetween(FIRST, frame_end)
    )


def _last_non_null(name: str) -> Column:
    return last(name, ignorenulls=True)


def _position_if_not_null(name: str, position: Column) -> Column:
    return when(isnotnull(name), position)
