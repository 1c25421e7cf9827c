"""Aggregate metric updates into cumulative readings, as a live registry does. Reporting never resets a metric."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, when

from metricloom.functions.numbers import gauge_number, try_cast_long, exact_sum
from metricloom.functions.times import next_tick
from metricloom.model import (
    GAUGE_TYPE,
    KINDS,
    METRIC_KEY,
    QUANTILE_LEVELS,
    QUANTILES,
    SUMMARY_KINDS,
    TOTAL_KINDS,
)
from metricloom.operators.ordered import forward_fill
from metricloom.operators.quantiles import exact_quantiles
from metricloom.operators.skew import distinct_rows, build_hot_key_predicate
from metricloom.options import Period
from metricloom.session import materialize


def unknown_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct updates with an unsupported metric kind."""
    return (
        updates.filter(f"kind NOT IN {KINDS}")
        .distinct()
        .withColumn("reason", lit("unknown kind"))
    )


def known_updates(updates: DataFrame) -> DataFrame:
    """Return updates of the five supported kinds, with gauges converted to `number`. Duplicates are kept."""
    return updates.filter(f"kind IN {KINDS}").select(
        *METRIC_KEY, "seq", "ts", "amount", gauge_number().alias("number")
    )


def total_count() -> Column:
    """Sum amounts for counters and meters, count observations for summaries, and return null for gauges."""
    increment_sql = f"""CASE
        WHEN kind IN {TOTAL_KINDS} THEN coalesce(amount, 0)
        WHEN kind IN {SUMMARY_KINDS} THEN IF(amount IS NULL, 0, 1)
    END"""
    return exact_sum(expr(increment_sql))


def last_gauge_value() -> Column:
    """Return the `number` of a gauge's latest update, even if it is null and an earlier one is not."""
    return expr("max_by(number, IF(kind = 'gauge', struct(ts, seq), NULL))")


def accumulate_readings(updates: DataFrame) -> DataFrame:
    """Compute each metric's current reading: `metric_count`, `gauge_value` and exact, unscaled `quantiles`.

    A single aggregation handles all five kinds, but only collects observations for summaries whose row counts
    are known to be small. Summaries with hot keys are excluded and ranked across multiple tasks.
    """
    is_summary = expr(f"kind IN {SUMMARY_KINDS}")
    updates = known_updates(updates)
    is_hot_key = build_hot_key_predicate(updates.filter(is_summary), METRIC_KEY)
    ranks_sql = ", ".join(
        f"ceil(size(amounts) * {level}BD)" for level in QUANTILES.values()
    )
    non_hot_readings = (
        distinct_rows(
            updates
            if is_hot_key is None
            else updates.filter(~(is_summary & is_hot_key))
        )
        .groupBy(*METRIC_KEY)
        .agg(
            try_cast_long(total_count()).alias("metric_count"),
            last_gauge_value().alias("gauge_value"),
            sort_array(collect_list(when(is_summary, col("amount")))).alias("amounts"),
        )
        .withColumn(
            "quantiles",
            expr(f"transform(array({ranks_sql}), rank -> get(amounts, int(rank) - 1))"),
        )
        .drop("amounts")
    )
    if is_hot_key is None:
        return non_hot_readings
    hot_observations = distinct_rows(
        updates.filter(is_summary & is_hot_key).select(*METRIC_KEY, "seq", "amount")
    )
    hot_quantiles = exact_quantiles(
        hot_observations, METRIC_KEY, "amount", QUANTILE_LEVELS, hot=lit(True)
    )
    return non_hot_readings.unionByName(
        hot_quantiles.withColumnRenamed("observation_count", "metric_count"),
        allowMissingColumns=True,
    )


def as_readings(accumulated: DataFrame) -> DataFrame:
    """Project accumulated metrics to the format of stored readings, ready for conversion."""
    gauge_sql = f"CAST(struct(gauge_value, NULL, NULL) AS {GAUGE_TYPE}) AS gauge"
    return accumulated.selectExpr(
        *METRIC_KEY,
        "metric_count",
        gauge_sql,
        "CAST(quantiles AS ARRAY<DOUBLE>) AS quantiles",
    )


def periodic_readings(updates: DataFrame, period: Period = Period()) -> DataFrame:
    """Reconstruct each process's reports: a snapshot of all its metrics so far, at each tick after an update.

    Updates are pre-aggregated to one row per metric and tick, so the size of a window partition depends on
    the length of the metric's history rather than its update rate.
    """
    deltas = materialize(
        distinct_rows(known_updates(updates))
        .groupBy(*METRIC_KEY, next_tick("ts", period.micros).alias("reported_at"))
        .agg(total_count().alias("step"), last_gauge_value().alias("gauge_value"))
    )
    cumulative_window = (
        Window.partitionBy(*METRIC_KEY)
        .orderBy("reported_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    states = deltas.withColumn(
        "metric_count", try_cast_long(F.sum("step").over(cumulative_window))
    )
    return forward_fill(
        states, ["process_id"], ["metric_name", "kind"], "reported_at"
    ).selectExpr(
        "process_id",
        "step_no AS snapshot_id",
        "reported_at",
        "metric_name",
        "kind",
        "metric_count",
        "gauge_value",
    )
