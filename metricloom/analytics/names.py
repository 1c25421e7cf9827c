"""Impact of sanitising and renaming on a fleet's metric names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    first,
    struct,
)

from metricloom.functions.names import sanitize_name
from metricloom.functions.patterns import replace_matches
from metricloom.model import FAMILY_KEY, READING_KEY, SCOPE_KEY, SERIES_KEY
from metricloom.operators.convert import pack_readings
from metricloom.operators.decorate import rename_metrics
from metricloom.operators.identity import attach_identity
from metricloom.operators.skew import distinct_rows, deduplicate_by_key, lookup
from metricloom.options import RenameRule


def name_variants(metrics: DataFrame) -> DataFrame:
    """Return each distinct `metric_name` with its `safe_name` and the number of raw names that map to it."""
    names = distinct_rows(metrics.select("metric_name")).withColumn(
        "safe_name", sanitize_name("metric_name")
    )
    variant_counts = names.groupBy("safe_name").agg(expr("count(*) AS variant_count"))
    return lookup(names, variant_counts, ["safe_name"]).select(
        "metric_name", "safe_name", "variant_count"
    )


def dropped_metrics(readings: DataFrame, rule: RenameRule | None = None) -> DataFrame:
    """List metrics dropped by deduplication, with the retained metric, name collision cause and affected reports."""
    families = pack_readings(deduplicate_by_key(readings, READING_KEY)).withColumn(
        "safe_name", col("family_name")
    )
    dedup_window = (
        Window.partitionBy(*SCOPE_KEY, *FAMILY_KEY)
        .orderBy(desc("origin"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rename_metrics(families, rule)
        .withColumn("winner", first(struct("origin", "safe_name")).over(dedup_window))
        .filter("origin != winner.origin")
        .selectExpr(
            *SCOPE_KEY,
            "origin AS lost_origin",
            "winner.origin AS winning_origin",
            "family_name",
            "IF(safe_name = winner.safe_name, 'sanitising', 'renaming') AS cause",
        )
        .groupBy("process_id", "lost_origin", "winning_origin", "family_name", "cause")
        .agg(
            expr("count(*) AS scope_count"),
            expr("min(snapshot_id) AS first_snapshot_id"),
            expr("max(snapshot_id) AS last_snapshot_id"),
        )
    )


def rename_impact(
    readings: DataFrame, processes: DataFrame, rule: RenameRule
) -> DataFrame:
    """Count distinct raw, sanitised and renamed names per application, plus the names `rule` does not match."""
    rule.check(readings.sparkSession)
    series = attach_identity(distinct_rows(readings.select(*SERIES_KEY)), processes)
    names = distinct_rows(series.select("app_name", "metric_name"))
    variant_counts = names.groupBy(
        "app_name", sanitize_name("metric_name").alias("safe_name")
    ).count()
    new_name = replace_matches("safe_name", rule.pattern, rule.replacement)
    return variant_counts.groupBy("app_name").agg(
        expr("sum(count) AS raw_names"),
        expr("count(*) AS safe_names"),
        count_distinct(new_name).alias("new_names"),
        count_if(~col("safe_name").rlike(rule.pattern)).alias("unmatched_names"),
    )
