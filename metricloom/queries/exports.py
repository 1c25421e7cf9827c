"""End-to-end export queries, from readings or updates to samples, exposition text and delivered requests."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from metricloom.jvm_rules import JVM_BEANS
from metricloom.model import ATTRIBUTE_KEY, GATEWAY_GROUP_KEY, SAMPLE_KEY, SCOPE_KEY
from metricloom.operators.families import dedup_families
from metricloom.operators.filters import name_and_kind, name_pattern
from metricloom.operators.identity import UNKNOWN
from metricloom.operators.settings import DEFAULT_JMX_CONFIG
from metricloom.options import ExportOptions, JmxOptions
from metricloom.plans import export, publish
from metricloom.plans.backfill import summarize_backfill, run_backfill
from metricloom.queries.common import (
    FULL_EXPORT,
    SAMPLE_COLUMNS,
    STRIP_DRIVER_PREFIX,
    format_output,
)
from metricloom.session import make_unique_path
from metricloom.sinks.table import Table
from metricloom.sinks.transport import RecordingTransport
from metricloom.sources.inputs import Inputs

RECEIPT_COLUMNS = (*SCOPE_KEY, "http_method", "url", "send_order", "outcome")
EXPORT_COLUMNS = (*SAMPLE_KEY, *SAMPLE_COLUMNS, "timestamp_ms", *GATEWAY_GROUP_KEY)


def export_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every process's reports from all three collector types as deduplicated, routed samples."""
    samples = export.run_export(
        Inputs(spark, data_dir), make_unique_path(spark, "export"), FULL_EXPORT
    )
    return format_output(samples, *EXPORT_COLUMNS)


def export_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export samples from the collectors each process had registered at report time. Requests are recorded, not sent."""
    folder = make_unique_path(spark, "registered-export")
    options = replace(FULL_EXPORT, registered_only=True)
    recorder = RecordingTransport(f"{folder}/recorded")
    publish.run_delivery(
        Inputs(spark, data_dir), folder, recorder, options, keep_samples=True
    )
    return format_output(Table(spark, f"{folder}/samples").read(), *EXPORT_COLUMNS)


def export_with_fleet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all processes with the same labels, stable group key and metric filter."""
    options = replace(
        FULL_EXPORT,
        labels="env=prod,cost-centre=41",
        group_key="cluster=north,tier=batch",
        metric_filter=name_pattern,
        filter_options={"regex": "(.*[.])?(heap|tasks|shuffle|cache)[.][a-z-]+"},
    )
    return format_output(
        export.run_export(
            Inputs(spark, data_dir), make_unique_path(spark, "fleet-export"), options
        ),
        *EXPORT_COLUMNS,
    )


def export_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported rows, and excluded rows by reason, for each job and source."""
    return export.run_accounting(
        Inputs(spark, data_dir), make_unique_path(spark, "accounting"), FULL_EXPORT
    )


def export_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each process using its own collector, rename rule, timestamp and instance settings."""
    samples = export.run_configured_export(
        Inputs(spark, data_dir), make_unique_path(spark, "configured-export")
    )
    return format_output(samples, *EXPORT_COLUMNS)


def export_from_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series each process would publish after applying all updates, with their job and group key."""
    series = export.run_export_from_updates(
        Inputs(spark, data_dir), make_unique_path(spark, "series"), FULL_EXPORT
    )
    return format_output(
        series,
        "process_id",
        "origin",
        "kind",
        "sample_seq",
        *SAMPLE_COLUMNS,
        *GATEWAY_GROUP_KEY,
    )


def export_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export registry readings as renamed, labelled and timestamped samples with constant help text."""
    options = ExportOptions(rename=STRIP_DRIVER_PREFIX, timestamps=True)
    samples = export.run_registry_export(
        Inputs(spark, data_dir), make_unique_path(spark, "registry-export"), options
    )
    return format_output(
        samples,
        *SCOPE_KEY,
        "origin",
        "sample_seq",
        *SAMPLE_COLUMNS,
        "help",
        "timestamp_ms",
    )


def export_jmx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bean attributes as labelled and timestamped samples with their default names."""
    return _run_jmx_export_query(spark, data_dir, JmxOptions())


def export_jmx_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bean attributes using ordered mapping rules that set names, labels, types, help text and units."""
    return _run_jmx_export_query(spark, data_dir, JVM_BEANS)


def export_jmx_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each process's bean attributes using the JMX configuration referenced in its settings."""
    pool_options = JmxOptions(
        ("java.lang:*", "store.db:type=Pool,*"),
        lowercase_names=True,
        lowercase_label_names=True,
    )
    configs = {DEFAULT_JMX_CONFIG: JVM_BEANS, "/etc/fleet/beans.yaml": pool_options}
    samples = export.run_configured_jmx_export(
        Inputs(spark, data_dir), make_unique_path(spark, "configured-jmx"), configs
    )
    attribute_samples = samples.withColumnRenamed("sample_seq", "attr_seq")
    return format_output(
        attribute_samples,
        *ATTRIBUTE_KEY,
        "config_path",
        *SAMPLE_COLUMNS,
        "timestamp_ms",
        *GATEWAY_GROUP_KEY,
    )


def export_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill history in two runs (the earliest day, then the rest) and return counts per day and job."""
    inputs = Inputs(spark, data_dir)
    folder = make_unique_path(spark, "backfill")
    run_backfill(inputs, folder, FULL_EXPORT, max_days=1)
    return summarize_backfill(run_backfill(inputs, folder, FULL_EXPORT))


def render_exposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write exposition text files for application-defined collectors and return their lines."""
    return publish.run_exposition(
        dedup_families(Inputs(spark, data_dir)["samples"]),
        make_unique_path(spark, "exposition"),
    )


def push_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTTP method, path and body of each report's gateway request."""
    requests = publish.run_requests(
        Inputs(spark, data_dir), make_unique_path(spark, "requests"), FULL_EXPORT
    )
    return format_output(requests, *requests.columns)


def import_push_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored gateway requests back into sample lines, using only their paths and bodies."""
    folder = make_unique_path(spark, "import")
    requests = publish.run_requests(Inputs(spark, data_dir), folder, FULL_EXPORT)
    lines = publish.run_import(
        requests.select(*SCOPE_KEY, "request_path", "body"), folder
    )
    return format_output(
        lines,
        *SCOPE_KEY,
        "line_no",
        "status",
        *GATEWAY_GROUP_KEY,
        *SAMPLE_COLUMNS,
        "timestamp_ms",
    )


def push_deliver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery receipts from a dry run against a recording transport that rejects requests with an unknown job."""
    folder = make_unique_path(spark, "delivery")
    recorder = RecordingTransport(
        f"{folder}/recorded", refused_jobs=frozenset({UNKNOWN})
    )
    sent_requests = publish.run_delivery(
        Inputs(spark, data_dir), folder, recorder, FULL_EXPORT
    )
    return recorder.receipts(sent_requests).select(*RECEIPT_COLUMNS)


def push_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery receipts from a dry run using per-process settings, filters and gateways."""
    folder = make_unique_path(spark, "configured-delivery")
    recorder = RecordingTransport(f"{folder}/recorded")
    return publish.run_configured_delivery(
        Inputs(spark, data_dir), folder, recorder, name_and_kind
    ).select(*RECEIPT_COLUMNS)


def _run_jmx_export_query(
    spark: SparkSession, data_dir: str, beans: JmxOptions
) -> DataFrame:
    options = ExportOptions(jmx=True, timestamps=True, beans=beans)
    samples = export.run_jmx_export(
        Inputs(spark, data_dir), make_unique_path(spark, "jmx-export"), options
    )
    return format_output(
        samples, *ATTRIBUTE_KEY, *SAMPLE_COLUMNS, "help", "timestamp_ms"
    )
