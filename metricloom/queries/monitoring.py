"""Fleet monitoring queries: rates, rollups, quantiles, outliers and predictions."""

from pyspark.sql import DataFrame, SparkSession

from metricloom.analytics import fleet, series, summaries
from metricloom.learning.failures import train_failure_model
from metricloom.learning.profiles import train_profile_model
from metricloom.model import METRIC_KEY
from metricloom.operators.settings import resolve_settings
from metricloom.plans.history import run_downsampling, run_latency_rollup
from metricloom.queries.common import with_quantile_columns
from metricloom.session import make_unique_path
from metricloom.sources.inputs import Inputs


def meter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-second rates for all meters, handling counter resets."""
    return series.meter_rates(Inputs(spark, data_dir)["readings"])


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missed reports based on each process's reporting period."""
    inputs = Inputs(spark, data_dir)
    return series.report_gaps(
        inputs["readings"],
        resolve_settings(inputs["processes"], inputs["sink_properties"]),
    )


def downsample_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample all gauges to five-minute and hourly buckets."""
    buckets = run_downsampling(
        Inputs(spark, data_dir), make_unique_path(spark, "downsampled")
    )
    return buckets.selectExpr(
        "bucket_seconds", "* EXCEPT (bucket_seconds, bucket_date)"
    )


def heap_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each process's heap usage trend and predict whether the heap will be exhausted within ten minutes."""
    return series.gauge_trends(Inputs(spark, data_dir)["readings"])


def gauge_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gauge readings that are outliers relative to their series' baseline."""
    return series.gauge_anomalies(Inputs(spark, data_dir)["readings"])


def aligned_app_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align gauges to a common one-minute grid and aggregate them per application."""
    inputs = Inputs(spark, data_dir)
    return fleet.aligned_gauges(inputs["readings"], inputs["processes"])


def job_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the latest counter and meter values by job and role."""
    inputs = Inputs(spark, data_dir)
    return fleet.job_rollup(inputs["readings"], inputs["processes"])


def straggler_executors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find executors whose tasks take more than twice as long as their peers'."""
    inputs = Inputs(spark, data_dir)
    return fleet.straggler_executors(inputs["readings"], inputs["processes"])


def jmx_memory_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak memory pool utilization for each process."""
    return fleet.memory_pressure(Inputs(spark, data_dir)["jmx_attributes"])


def top_timer_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten processes by total duration for each day and timer."""
    return fleet.top_timer_consumers(Inputs(spark, data_dir)["updates"])


def approx_summary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for each histogram and timer."""
    quantiles = summaries.approx_quantiles(Inputs(spark, data_dir)["updates"])
    return with_quantile_columns(quantiles, *METRIC_KEY, "observation_count")


def decayed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decayed quantiles for each histogram and timer, giving recent observations more weight."""
    quantiles = summaries.decayed_quantiles(Inputs(spark, data_dir)["updates"])
    return with_quantile_columns(quantiles, *METRIC_KEY, "observation_count", "last_ts")


def periodic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running quantiles for each histogram and timer as of each ten-second report."""
    quantiles = summaries.running_quantiles(Inputs(spark, data_dir)["updates"])
    return with_quantile_columns(
        quantiles, *METRIC_KEY, "reported_at", "observation_count"
    )


def fleet_quantile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide hourly and daily latency quantiles for each timer."""
    return run_latency_rollup(
        Inputs(spark, data_dir), make_unique_path(spark, "latency")
    )


def executor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster executors into four workload profiles."""
    inputs = Inputs(spark, data_dir)
    return train_profile_model(
        inputs["readings"], inputs["processes"], make_unique_path(spark, "profiles")
    )


def failure_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a failure model and return each process's predicted failure risk."""
    inputs = Inputs(spark, data_dir)
    return train_failure_model(
        inputs["readings"], inputs["processes"], make_unique_path(spark, "failures")
    )
