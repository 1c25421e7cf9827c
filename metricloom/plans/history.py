"""Jobs that write historical tables for long-term retention."""

from pyspark.sql import DataFrame

from metricloom.analytics.gateway import family_history
from metricloom.analytics.series import downsample_gauges
from metricloom.analytics.summaries import hourly_histograms, roll_up_histograms
from metricloom.functions.times import utc_date
from metricloom.operators.accumulate import periodic_readings
from metricloom.options import Period
from metricloom.sinks.table import Table
from metricloom.sources.inputs import Inputs


def run_periodic_readings(
    inputs: Inputs, folder: str, period: Period = Period()
) -> DataFrame:
    """Rebuild each process's periodic reports from its updates and write them to `folder`/reports."""
    return Table(inputs.spark, f"{folder}/reports").replace(
        periodic_readings(inputs["updates"], period)
    )


def run_downsampling(inputs: Inputs, folder: str) -> DataFrame:
    """Write five-minute and hourly gauges to `folder`/gauges, partitioned by bucket duration and UTC date."""
    buckets = downsample_gauges(inputs["readings"]).withColumn(
        "bucket_date", utc_date("bucket_start")
    )
    return Table(
        inputs.spark, f"{folder}/gauges", partition_by=["bucket_seconds", "bucket_date"]
    ).replace(buckets)


def run_family_history(inputs: Inputs, folder: str) -> DataFrame:
    """Write the version history of every family served by the gateway to `folder`/versions."""
    return Table(inputs.spark, f"{folder}/versions").replace(
        family_history(inputs["pushes"])
    )


def run_latency_rollup(inputs: Inputs, folder: str) -> DataFrame:
    """Write hourly histograms of all timers to `folder`/histograms, and return the quantiles computed from them."""
    histograms = Table(inputs.spark, f"{folder}/histograms").replace(
        hourly_histograms(inputs["updates"])
    )
    return roll_up_histograms(histograms)
