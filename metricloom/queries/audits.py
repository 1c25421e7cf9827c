"""Audits of metric names, labels and cardinality."""

from pyspark.sql import DataFrame, SparkSession

from metricloom.analytics import cardinality, names
from metricloom.analytics.lint import lint_samples
from metricloom.learning import rename_rules
from metricloom.model import SERIES_KEY
from metricloom.options import RenameRule
from metricloom.plans.export import build_export_samples
from metricloom.queries.common import FULL_EXPORT, STRIP_DRIVER_PREFIX
from metricloom.sources.inputs import Inputs

STRIP_RUN_AND_EXECUTOR = RenameRule("^app_[0-9]+_[0-9]+_+[A-Za-z0-9]+_+(.+)", "$1")


def sanitize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw metric name with its sanitized form and the number of names that collide on that form."""
    return names.name_variants(_all_metrics(Inputs(spark, data_dir)))


def learn_rename_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename rules for the run, executor and query ids found in the fleet's names, each with its effect."""
    return rename_rules.learn_rename_rules(_all_metrics(Inputs(spark, data_dir)))


def lost_metrics_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metrics that are dropped from exports because of name collisions."""
    return names.dropped_metrics(
        Inputs(spark, data_dir)["readings"], STRIP_DRIVER_PREFIX
    )


def rename_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much stripping run and executor ids reduces each application's metric name cardinality."""
    inputs = Inputs(spark, data_dir)
    return names.rename_impact(
        inputs["readings"], inputs["processes"], STRIP_RUN_AND_EXECUTOR
    )


def exposition_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lint a full export for samples that a gateway would reject or misinterpret."""
    return lint_samples(build_export_samples(Inputs(spark, data_dir), FULL_EXPORT))


def series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count time series per job and family."""
    inputs = Inputs(spark, data_dir)
    return cardinality.series_cardinality(inputs["samples"], inputs["processes"])


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative series cardinality per family."""
    return cardinality.estimate_series(Inputs(spark, data_dir)["samples"])


def series_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and ended series per family and hour."""
    return cardinality.series_churn(Inputs(spark, data_dir)["samples"])


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values per family and label."""
    return cardinality.label_cardinality(Inputs(spark, data_dir)["samples"])


def heavy_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: values that account for at least 1% of their label's occurrences."""
    return cardinality.heavy_hitter_label_values(Inputs(spark, data_dir)["samples"])


def _all_metrics(inputs: Inputs) -> DataFrame:
    return (
        inputs["readings"]
        .select(*SERIES_KEY)
        .unionByName(inputs["updates"].select(*SERIES_KEY))
    )
