"""Queries that load and filter readings from spooled lines, updates and nested registries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from metricloom.functions.numbers import gauge_number
from metricloom.model import METRIC_KEY, READING_KEY, SCOPE_KEY
from metricloom.operators import filters, registries
from metricloom.operators.skew import distinct_rows, deduplicate_by_key
from metricloom.plans.catalog import MetricCatalog
from metricloom.plans.export import run_accumulation
from metricloom.plans.history import run_periodic_readings
from metricloom.plans.spool import run_line_load, run_line_merge
from metricloom.queries.common import with_quantile_columns
from metricloom.session import make_unique_path
from metricloom.sources.inputs import Inputs


def scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spooled line with its status and, if valid, its parsed reading."""
    lines = run_line_load(
        Inputs(spark, data_dir)["reading_lines"], make_unique_path(spark, "spool")
    )
    return lines.selectExpr(
        "line_id",
        "status",
        *SCOPE_KEY,
        "reported_at",
        "metric_name",
        "kind",
        "metric_count",
        *(f"gauge.{field} AS gauge_{field}" for field in ("num", "flag", "text")),
        "array_size(quantiles) AS quantile_count",
    )


def merge_spooled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert spooled readings and return all stored readings with their outcome: kept, inserted or replaced."""
    inputs = Inputs(spark, data_dir)
    return run_line_merge(
        inputs["readings"],
        inputs["reading_lines"],
        make_unique_path(spark, "merged-readings"),
    ).select(
        *READING_KEY,
        "reported_at",
        "kind",
        "metric_count",
        gauge_number().alias("gauge_value"),
        expr("coalesce(array_size(quantiles), 0) AS quantile_count"),
        "outcome",
    )


def accumulate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all updates into the current reading for each metric, with exact quantiles."""
    readings = run_accumulation(
        Inputs(spark, data_dir), make_unique_path(spark, "accumulation")
    )
    return with_quantile_columns(readings, *METRIC_KEY, "metric_count", "gauge_value")


def periodic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild reports at ten-second intervals from the updates."""
    return run_periodic_readings(
        Inputs(spark, data_dir), make_unique_path(spark, "periodic-readings")
    )


def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fleet's metric catalog incrementally, one day at a time."""
    return MetricCatalog(spark, make_unique_path(spark, "catalog")).merge(
        Inputs(spark, data_dir)["readings"]
    )


def mount_registries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the fully qualified names of metrics in nested registries."""
    return registries.mount_registries(Inputs(spark, data_dir)["registry_entries"])


def registry_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registries, metrics and samples in each mounted registry's subtree."""
    return registries.compute_subtree_sizes(Inputs(spark, data_dir)["registry_entries"])


def filter_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated readings for task and shuffle metrics."""
    filtered_readings = filters.filter_metrics(
        Inputs(spark, data_dir)["readings"], ".*[.](tasks|shuffle)[.].*"
    )
    metric_values = filtered_readings.select(
        *READING_KEY, "kind", "metric_count", gauge_number().alias("gauge_value")
    )
    return deduplicate_by_key(metric_values, READING_KEY)


def custom_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each process's name and kind filter, and return the matching readings with the filter options used."""
    inputs = Inputs(spark, data_dir)
    readings = distinct_rows(inputs["readings"].select(*READING_KEY, "kind"))
    options_expr = "array_join(transform(map_entries(filter_options), it -> concat(it.key, '=', it.value)), ',')"
    return filters.custom_filter(
        readings, inputs["sink_properties"], filters.name_and_kind
    ).selectExpr(*READING_KEY, "kind", f"{options_expr} AS filter_options")
