"""Time series analysis of individual metrics: rates, gaps, downsampling, trends, outliers and alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from metricloom.functions.numbers import gauge_number, is_finite
from metricloom.functions.times import HOUR, MINUTE, SECOND, floor_time, seconds_between
from metricloom.model import READING_KEY, SCOPE_KEY, SERIES_KEY
from metricloom.operators.decorate import get_report_times
from metricloom.operators.ordered import (
    next_non_null,
    previous_non_null,
    with_window_measures,
    snapshot_slices,
)
from metricloom.operators.quantiles import MEDIAN, exact_quantiles
from metricloom.operators.skew import distinct_rows, build_hot_key_predicate, lookup
from metricloom.options import Period

HEAP_USAGE = "heap.usage"
# Scales the median absolute deviation (MAD) to the standard deviation for normally distributed values.
MAD_TO_SIGMA = 1.4826


def gauge_points(
    readings: DataFrame, name_suffix: str = "", flags: bool = False
) -> DataFrame:
    """Return gauge readings with a finite `value`, keeping duplicates. If `flags` is set, include booleans as 1 or 0."""
    return (
        readings.filter(
            expr("kind = 'gauge'") & col("metric_name").endswith(name_suffix)
        )
        .select(
            *READING_KEY,
            "reported_at",
            (gauge_number() if flags else col("gauge.num")).alias("value"),
        )
        .filter(is_finite("value"))
    )


def meter_rates(readings: DataFrame) -> DataFrame:
    """Compute each meter's per-second rate since its previous reading. A decrease is treated as a reset to zero."""
    counts = readings.filter("kind = 'meter' AND metric_count IS NOT NULL").select(
        *READING_KEY, "reported_at", "metric_count"
    )
    prev_reading = previous_non_null(struct("metric_count", "reported_at"))
    return (
        with_window_measures(
            distinct_rows(counts),
            SERIES_KEY,
            ["snapshot_id"],
            snapshot_slices(),
            before=prev_reading,
        )
        .filter("before IS NOT NULL")
        .withColumn("was_reset", expr("metric_count < before.metric_count"))
        .select(
            *READING_KEY,
            "was_reset",
            expr(
                "IF(was_reset, metric_count, try_subtract(metric_count, before.metric_count)) AS increase"
            ),
            seconds_between("before.reported_at", "reported_at").alias(
                "elapsed_seconds"
            ),
        )
        .withColumn(
            "rate", expr("IF(elapsed_seconds > 0, increase / elapsed_seconds, NULL)")
        )
    )


def report_gaps(readings: DataFrame, settings: DataFrame) -> DataFrame:
    """Find gaps between consecutive reports that exceed 1.5 times the process's reporting period."""
    intervals = with_window_measures(
        get_report_times(readings),
        ["process_id"],
        ["snapshot_id"],
        snapshot_slices(),
        gap_start=previous_non_null("reported_at"),
    )
    return (
        lookup(
            intervals,
            settings.select("process_id", "period_seconds"),
            ["process_id"],
            "left",
        )
        .fillna({"period_seconds": Period().micros // SECOND})
        .selectExpr(
            "*",
            "unix_micros(reported_at) - unix_micros(gap_start) AS gap",
            f"period_seconds * {SECOND}BD AS period",
        )
        .filter("2 * gap > 3 * period")
        .selectExpr(
            *SCOPE_KEY,
            "gap_start",
            "reported_at AS gap_end",
            "period_seconds",
            "(2 * gap + period) div (2 * period) - 1 AS missed_reports",
        )
    )


def downsample_gauges(
    readings: DataFrame, bucket_sizes: tuple[int, ...] = (5 * MINUTE, HOUR)
) -> DataFrame:
    """Compute each gauge's count, min, max, mean and latest value per time bucket, for each bucket size.

    `bucket_sizes` are in microseconds. Readings are aggregated once at the smallest size and then rolled up, so
    the other sizes must be multiples of it.
    """
    min_size = min(bucket_sizes)
    if min_size % SECOND or any(size % min_size for size in bucket_sizes):
        raise ValueError(
            "bucket lengths must be whole seconds and multiples of the shortest"
        )
    base_aggregates = (
        distinct_rows(gauge_points(readings, flags=True))
        .groupBy(*SERIES_KEY, floor_time("reported_at", min_size).alias("start"))
        .agg(
            expr("count(*) AS readings"),
            expr("min(value) AS least"),
            expr("max(value) AS greatest"),
            expr("sum(value) AS total"),
            expr("max_by(value, struct(reported_at, snapshot_id)) AS latest"),
        )
    )
    buckets = (
        struct(
            lit(size // SECOND).alias("bucket_seconds"),
            floor_time("start", size).alias("bucket_start"),
        )
        for size in bucket_sizes
    )
    return (
        base_aggregates.select("*", inline(array(*buckets)))
        .groupBy("bucket_seconds", *SERIES_KEY, "bucket_start")
        .agg(
            expr("sum(readings) AS reading_count"),
            expr("min(least) AS min_value"),
            expr("max(greatest) AS max_value"),
            expr("sum(total) / sum(readings) AS mean_value"),
            expr("max_by(latest, start) AS latest_value"),
        )
    )


def gauge_trends(
    readings: DataFrame,
    name_suffix: str = HEAP_USAGE,
    horizon: timedelta = timedelta(minutes=10),
    limit: float = 1.0,
) -> DataFrame:
    """Fit a least-squares line to each series with at least three distinct timestamps and forecast `horizon` ahead.

    Time is measured relative to the series' last reading, which preserves precision for short series.
    """
    points = distinct_rows(gauge_points(readings, name_suffix))
    time_ranges = points.groupBy(*SERIES_KEY).agg(
        expr("min(reported_at) AS first_at"), expr("max(reported_at) AS last_at")
    )
    return (
        lookup(points, time_ranges, SERIES_KEY)
        .withColumn(
            "hours", seconds_between("last_at", "reported_at") / (HOUR // SECOND)
        )
        .groupBy(*SERIES_KEY)
        .agg(
            expr("count(*) AS reading_count"),
            expr("regr_slope(value, hours) AS slope_per_hour"),
            expr("regr_intercept(value, hours) AS fitted_last"),
            expr(
                "bool_or(first_at < reported_at AND reported_at < last_at) AS has_third_instant"
            ),
        )
        .filter("has_third_instant")
        .drop("has_third_instant")
        .withColumn(
            "forecast",
            col("fitted_last") + col("slope_per_hour") * (horizon / timedelta(hours=1)),
        )
        .withColumn("at_risk", col("forecast") > limit)
    )


def gauge_anomalies(
    readings: DataFrame, threshold: float = 5.0, min_readings: int = 8
) -> DataFrame:
    """Find gauge readings whose absolute robust z-score, based on the series' median and MAD, exceeds `threshold`."""
    is_hot_key = build_hot_key_predicate(gauge_points(readings), SERIES_KEY)
    points = distinct_rows(gauge_points(readings).drop("reported_at"))
    baselines = (
        exact_quantiles(points, SERIES_KEY, "value", MEDIAN, is_hot_key)
        .filter(f"observation_count >= {min_readings}")
        .selectExpr(*SERIES_KEY, "quantiles[0] AS baseline")
    )
    deviations = lookup(points, baselines, SERIES_KEY).withColumn(
        "distance", expr("abs(value - baseline)")
    )
    scaled_mads = exact_quantiles(
        deviations, SERIES_KEY, "distance", MEDIAN, is_hot_key
    ).selectExpr(*SERIES_KEY, f"{MAD_TO_SIGMA}D * quantiles[0] AS spread")
    return (
        lookup(deviations, scaled_mads.filter("spread > 0"), SERIES_KEY)
        .selectExpr(
            *READING_KEY,
            "value AS gauge_value",
            "baseline",
            "spread",
            "try_divide(value - baseline, spread) AS score",
        )
        .filter(F.abs("score") > threshold)
    )


def threshold_alerts(
    points: DataFrame, threshold: float, min_run_length: int
) -> DataFrame:
    """Find runs of at least `min_run_length` consecutive values above `threshold` in deduplicated `gauge_points`.

    Breaches are grouped by the next point at or below the threshold. An alert fires when a run reaches
    `min_run_length` points.
    """
    recovery_point = when(
        col("value") <= threshold, struct("snapshot_id", "reported_at")
    )
    breaches = (
        with_window_measures(
            points,
            SERIES_KEY,
            ["snapshot_id"],
            snapshot_slices(),
            low=next_non_null(recovery_point),
        )
        .filter(col("value") > threshold)
        .withColumn("ending", struct("low.snapshot_id", "low.reported_at"))
    )
    run_key = [*SERIES_KEY, "ending"]
    runs = breaches.groupBy(*run_key).agg(
        expr("min(snapshot_id) AS first_snapshot_id"),
        expr("count(*) AS reading_count"),
        expr("max(value) AS peak"),
    )
    fired_alerts = (
        breaches.withColumn(
            "place",
            row_number().over(Window.partitionBy(*run_key).orderBy("snapshot_id")),
        )
        .filter(col("place") == min_run_length)
        .selectExpr(*run_key, "reported_at AS fired_at")
    )
    return runs.join(fired_alerts, run_key).selectExpr(
        *SERIES_KEY,
        "first_snapshot_id",
        "fired_at",
        "ending.reported_at AS resolved_at",
        "reading_count",
        "peak",
    )
