"""Cross-process metric aggregations that no single exporter can compute."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, get, lead, row_number, unix_micros

from metricloom.analytics.series import gauge_points
from metricloom.functions.beans import property_value
from metricloom.functions.names import base_name
from metricloom.functions.numbers import is_finite, try_cast_long, exact_sum
from metricloom.functions.times import MINUTE, ceil_time, floor_time, utc_date
from metricloom.model import (
    METRIC_KEY,
    NANOS_PER_SECOND,
    SCOPE_KEY,
    SERIES_KEY,
    SUMMARY_KINDS,
    TOTAL_KINDS,
)
from metricloom.operators.identity import attach_identity, with_identity
from metricloom.operators.jmx import filter_beans
from metricloom.operators.quantiles import MEDIAN, exact_quantiles
from metricloom.operators.skew import distinct_rows, build_hot_key_predicate, lookup

MEMORY_POOLS = "java.lang:type=MemoryPool,name=*,*"
TASK_TIMER = "tasks.run-time"


def aligned_gauges(
    readings: DataFrame, processes: DataFrame, lookback_minutes: int = 5
) -> DataFrame:
    """Sum each application's gauges on a one-minute grid, forward-filling each series for up to `lookback_minutes`.

    Each series is first downsampled to one value per minute, so its window scales with time span, not reading count.
    """
    minute_values = (
        gauge_points(readings, flags=True)
        .groupBy(
            *SERIES_KEY, unix_micros(ceil_time("reported_at", MINUTE)).alias("minute")
        )
        .agg(expr("max_by(value, struct(reported_at, snapshot_id)) AS value"))
        .withColumn(
            "next_minute",
            lead("minute").over(Window.partitionBy(*SERIES_KEY).orderBy("minute")),
        )
    )
    apps = processes.filter("app_id IS NOT NULL").select("process_id", "app_id")
    fill_end_sql = (
        f"least(next_minute, minute + {lookback_minutes * MINUTE}) - {MINUTE}"
    )
    return (
        lookup(minute_values, apps, ["process_id"])
        .withColumn("base_name", base_name())
        .withColumn(
            "minute", expr(f"explode(sequence(minute, {fill_end_sql}, {MINUTE}))")
        )
        .groupBy("app_id", "base_name", expr("timestamp_micros(minute) AS grid_time"))
        .agg(
            expr("count(*) AS series_count"),
            expr("sum(value) AS total"),
            expr("max(value) AS highest"),
        )
    )


def job_rollup(readings: DataFrame, processes: DataFrame) -> DataFrame:
    """Sum the latest counter and meter values across processes by job and role, with a rollup under role `all`."""
    by_process = (
        readings.filter(f"kind IN {TOTAL_KINDS} AND metric_count IS NOT NULL")
        .groupBy(*METRIC_KEY)
        .agg(expr("max_by(metric_count, snapshot_id) AS latest"))
        .groupBy("process_id", base_name().alias("base_name"), "kind")
        .agg(exact_sum("latest").alias("total"), expr("max(latest) AS highest"))
    )
    return (
        attach_identity(by_process, processes)
        .withColumn("role", expr("explode(array(role, 'all'))"))
        .groupBy("job", "role", "base_name", "kind")
        .agg(
            expr("count(*) AS process_count"),
            try_cast_long(F.sum("total")).alias("total"),
            expr("max(highest) AS highest"),
        )
    )


def straggler_executors(
    readings: DataFrame, processes: DataFrame, factor: float = 2.0, min_peers: int = 3
) -> DataFrame:
    """Find executors whose latest median task time exceeds `factor` times their application's median."""
    task_times = (
        readings.filter(
            expr("kind = 'timer' AND metric_count > 0")
            & col("metric_name").endswith(TASK_TIMER)
        )
        .withColumn("median", get("quantiles", 0))
        .filter(is_finite("median") & expr("median > 0"))
        .groupBy("process_id")
        .agg(
            expr(
                f"max_by(median, struct(snapshot_id, metric_name)) / {NANOS_PER_SECOND} AS task_seconds"
            )
        )
    )
    executors = (
        with_identity(processes)
        .filter("role = 'executor'")
        .select("process_id", "app_id")
    )
    executor_times = task_times.join(executors, "process_id")
    app_medians = exact_quantiles(
        executor_times,
        ["app_id"],
        "task_seconds",
        MEDIAN,
        build_hot_key_predicate(executors, ["app_id"]),
    ).selectExpr(
        "app_id", "quantiles[0] AS app_seconds", "observation_count AS peer_count"
    )
    return (
        lookup(
            executor_times,
            app_medians.filter(col("peer_count") >= min_peers),
            ["app_id"],
        )
        .filter(col("task_seconds") > col("app_seconds") * factor)
        .select("process_id", "app_id", "task_seconds", "app_seconds", "peer_count")
    )


def memory_pressure(attributes: DataFrame) -> DataFrame:
    """Return each bounded memory pool's peak and latest utilisation, and the first snapshot to reach the peak."""
    usage = attributes.filter(
        expr("attr_name IN ('used', 'max') AND attr_path = array('Usage')")
        & is_finite("gauge.num")
    )
    utilisation = (
        filter_beans(usage, [MEMORY_POOLS])
        .groupBy(*SCOPE_KEY, property_value("object_name", "name").alias("pool"))
        .agg(
            expr("max_by(gauge.num, IF(attr_name = 'used', attr_seq, NULL)) AS used"),
            expr("max_by(gauge.num, IF(attr_name = 'max', attr_seq, NULL)) AS allowed"),
        )
        .filter("used IS NOT NULL AND allowed > 0")
        .withColumn("fill", expr("used / allowed"))
    )
    return utilisation.groupBy("process_id", "pool").agg(
        expr("count(*) AS scope_count"),
        expr("max(fill) AS peak_fill"),
        expr("min_by(snapshot_id, struct(-fill, snapshot_id)) AS peak_snapshot_id"),
        expr("max_by(fill, snapshot_id) AS last_fill"),
    )


def top_timer_consumers(updates: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` processes by total duration per day and timer, with their share of the fleet total."""
    timer_day_key = ["update_date", "base_name"]
    durations = (
        distinct_rows(
            updates.filter("kind = 'timer' AND amount >= 0").select(
                *SERIES_KEY, "seq", "ts", "amount"
            )
        )
        .groupBy(
            utc_date("ts").alias("update_date"),
            base_name().alias("base_name"),
            "process_id",
        )
        .agg(expr("count(*) AS call_count"), exact_sum("amount").alias("nanos"))
    )
    totals = durations.groupBy(*timer_day_key).agg(expr("sum(nanos) AS all_nanos"))
    rank = row_number().over(
        Window.partitionBy(*timer_day_key).orderBy(desc("nanos"), "process_id")
    )
    return (
        durations.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .join(totals, timer_day_key)
        .selectExpr(
            *timer_day_key,
            "place",
            "process_id",
            "call_count",
            f"double(nanos) / {NANOS_PER_SECOND} AS total_seconds",
            "try_divide(double(nanos), double(all_nanos)) AS time_share",
        )
    )


def summable_updates(updates: DataFrame) -> DataFrame:
    return updates.filter(
        f"kind IN {(*TOTAL_KINDS, *SUMMARY_KINDS)} AND amount IS NOT NULL"
    ).drop("gauge")


def minute_totals(updates: DataFrame) -> DataFrame:
    """Aggregate deduplicated `summable_updates` by `app_name`, metric and minute. The sum cannot overflow."""
    return updates.groupBy(
        expr("coalesce(app_name, '') AS app_name"),
        base_name().alias("base_name"),
        "kind",
        floor_time("ts", MINUTE).alias("window_start"),
    ).agg(
        expr("count(*) AS update_count"),
        exact_sum("amount").alias("amount_sum"),
        expr("max(amount) AS amount_max"),
    )
