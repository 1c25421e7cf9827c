"""Cardinality of the time series and label values that collectors create, which drives metrics store cost.

A series is identified by process, sample name and label set. Families are not deduplicated here.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    collect_set,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    row_number,
    sort_array,
    xxhash64,
)

from metricloom.functions.labels import sorted_labels
from metricloom.functions.times import HOUR, floor_time, utc_date
from metricloom.model import SAMPLE_KEY
from metricloom.operators.identity import attach_identity
from metricloom.operators.skew import deduplicate_by_key

FAMILY_SERIES_KEY = ("family_name", "process_id", "sample_name", "sample_labels")
# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def series_cardinality(samples: DataFrame, processes: DataFrame) -> DataFrame:
    """Count series, processes and samples per job and family, along with the peak series count in a single report.

    Each series belongs to one process, so counts are pre-aggregated per process before the job lookup.
    """
    sample_counts = (
        _with_sorted_labels(deduplicate_by_key(samples, SAMPLE_KEY))
        .groupBy(*FAMILY_SERIES_KEY, "snapshot_id")
        .count()
    )
    family_process_key = ["family_name", "process_id"]
    by_series_and_by_report = sample_counts.groupingSets(
        [FAMILY_SERIES_KEY, [*family_process_key, "snapshot_id"]],
        *FAMILY_SERIES_KEY,
        "snapshot_id",
    ).agg(expr("count(*) AS sightings"), expr("sum(count) AS samples"))
    by_process = by_series_and_by_report.groupBy(*family_process_key).agg(
        expr("count_if(snapshot_id IS NULL) AS series"),
        expr("sum(IF(snapshot_id IS NULL, samples, 0)) AS samples"),
        expr("max(IF(snapshot_id IS NULL, 0, sightings)) AS peak"),
    )
    return (
        attach_identity(by_process, processes)
        .groupBy("job", "family_name")
        .agg(
            expr("sum(series) AS series_count"),
            expr("count(*) AS process_count"),
            expr("sum(samples) AS sample_count"),
            expr("max(peak) AS peak_scope_series"),
        )
    )


def series_churn(samples: DataFrame) -> DataFrame:
    """Count active, first-seen and last-seen series per family and hour."""
    hours = sort_array(collect_set(floor_time("reported_at", HOUR)))
    return (
        _with_sorted_labels(samples)
        .groupBy(*FAMILY_SERIES_KEY)
        .agg(hours.alias("hours"))
        .selectExpr(
            "family_name",
            "size(hours) AS hour_count",
            "posexplode(hours) AS (position, hour_start)",
        )
        .groupBy("family_name", "hour_start")
        .agg(
            expr("count(*) AS active_series"),
            expr("count_if(position = 0) AS new_series"),
            expr("count_if(position = hour_count - 1) AS ended_series"),
        )
    )


def estimate_series(samples: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct series per family with HyperLogLog. Only sketches are shuffled."""
    sketch = hll_sketch_agg(xxhash64(*FAMILY_SERIES_KEY), SKETCH_PRECISION)
    cumulative_window = (
        Window.partitionBy("family_name")
        .orderBy("report_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _with_sorted_labels(samples)
        .groupBy("family_name", utc_date("reported_at").alias("report_date"))
        .agg(sketch.alias("sketch"))
        .select(
            "family_name",
            "report_date",
            hll_sketch_estimate("sketch").alias("day_series"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "total_series"
            ),
        )
    )


def label_cardinality(samples: DataFrame) -> DataFrame:
    """Count entries, distinct values and processes per family and label, and find the most frequent value."""
    label_key = ["family_name", "label_name"]
    counts = (
        _explode_labels(samples)
        .groupingSets(
            [[*label_key, "label_value"], [*label_key, "process_id"]],
            *label_key,
            "label_value",
            "process_id",
        )
        .agg(expr("count(*) AS entries"))
    )
    return (
        counts.groupBy(*label_key)
        .agg(
            expr("sum(entries) FILTER (WHERE process_id IS NULL) AS entry_count"),
            expr("count(label_value) AS value_count"),
            expr("count(process_id) AS process_count"),
            expr(
                "min(struct(-entries AS rarity, label_value)) FILTER (WHERE process_id IS NULL) AS top"
            ),
        )
        .selectExpr(
            "* EXCEPT (top)", "top.label_value AS top_value", "-top.rarity AS top_count"
        )
    )


def heavy_hitter_label_values(
    samples: DataFrame, min_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Return the values that account for at least `min_share` of their label's entries.

    Counts are exact, because they are partially aggregated before the shuffle and partitioned by value after it.
    At most k = 1 / `min_share` values can qualify, so each task emits only its top k per label.
    """
    counts = (
        _explode_labels(samples)
        .groupBy("label_name", "label_value")
        .agg(expr("count(*) AS entry_estimate"))
    )
    totals = counts.groupBy("label_name").agg(
        expr("sum(entry_estimate) AS label_total")
    )
    rank = row_number().over(
        Window.partitionBy("label_name").orderBy(desc("entry_estimate"))
    )
    return (
        counts.withColumn("place", rank)
        .filter(f"place <= {int(1 / min_share)}")
        .join(totals, "label_name")
        .filter(
            f"entry_estimate * {min_share.denominator} >= label_total * {min_share.numerator}"
        )
        .select("label_name", "label_value", "label_total", "entry_estimate")
    )


def _with_sorted_labels(samples: DataFrame) -> DataFrame:
    return samples.withColumn("sample_labels", sorted_labels("sample_labels"))


def _explode_labels(samples: DataFrame) -> DataFrame:
    return (
        deduplicate_by_key(samples, SAMPLE_KEY)
        .selectExpr(
            "family_name",
            "process_id",
            "inline(sample_labels) AS (label_name, label_value)",
        )
        .fillna({"label_name": "", "label_value": ""})
    )
