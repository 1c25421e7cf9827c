"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from metricloom.model import (
    GATEWAY_GROUP_KEY,
    METRIC_KEY,
    QUANTILES,
    SAMPLE_KEY,
    SCOPE_KEY,
)
from metricloom.operators.filters import name_and_kind
from metricloom.queries.common import (
    FULL_EXPORT,
    SAMPLE_COLUMNS,
    format_output,
    with_quantile_columns,
)
from metricloom.session import make_unique_path
from metricloom.sinks.transport import RecordingTransport
from metricloom.sources.inputs import Inputs
from metricloom.streaming.exports import (
    ConfiguredExport,
    JmxExport,
    RegisteredExport,
    ReportExport,
)
from metricloom.streaming.pushes import GroupSessions, ServedFamilies
from metricloom.streaming.revisions import CollectorRegistry, ThresholdAlerts
from metricloom.streaming.spool import LineLoader
from metricloom.streaming.updates import CurrentReadings, MinuteTotals, PublishedSeries


def stream_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export samples from the readings stream. Requests are recorded, not sent."""
    return format_output(
        _run_stream_export(spark, data_dir, ["readings"]),
        *SCOPE_KEY,
        "origin",
        "sample_seq",
        *SAMPLE_COLUMNS,
        *GATEWAY_GROUP_KEY,
    )


def stream_export_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full export over three streams: readings, JMX attributes and application samples."""
    return format_output(
        _run_stream_export(spark, data_dir, FULL_EXPORT.source_tables),
        *SAMPLE_KEY,
        *SAMPLE_COLUMNS,
        "timestamp_ms",
        *GATEWAY_GROUP_KEY,
    )


def stream_export_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full export for registered collectors, reading collector events as a fourth stream."""
    inputs = Inputs(spark, data_dir)
    folder = make_unique_path(spark, "registered-stream")
    streams = {table: inputs.stream(table) for table in FULL_EXPORT.source_tables}
    events = inputs.stream("collector_events")
    transport = RecordingTransport(f"{folder}/recorded")
    job = RegisteredExport(
        streams, events, inputs["processes"], folder, transport, FULL_EXPORT
    )
    job.report()
    return format_output(
        job.samples.read(),
        *SAMPLE_KEY,
        *SAMPLE_COLUMNS,
        "timestamp_ms",
        *GATEWAY_GROUP_KEY,
    )


def stream_export_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming export with per-process settings and filters, adding each process's gateway URL."""
    inputs = Inputs(spark, data_dir)
    folder = make_unique_path(spark, "stream-configured")
    streams = inputs.stream("readings"), inputs.stream("jmx_attributes")
    transport = RecordingTransport(f"{folder}/recorded")
    job = ConfiguredExport(
        *streams,
        inputs["processes"],
        inputs["sink_properties"],
        folder,
        transport,
        name_and_kind,
    )
    job.report()
    return format_output(
        job.with_gateways(job.samples.read()),
        *SAMPLE_KEY,
        *SAMPLE_COLUMNS,
        "timestamp_ms",
        *GATEWAY_GROUP_KEY,
        "gateway_url",
    )


def stream_export_jmx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export samples from the JMX attributes stream, using the host name as the instance."""
    inputs = Inputs(spark, data_dir)
    folder = make_unique_path(spark, "stream-jmx")
    job = JmxExport(
        inputs.stream("jmx_attributes"), inputs["processes"], folder, host_instance=True
    )
    job.report()
    return format_output(
        job.samples.read().withColumnRenamed("sample_seq", "attr_seq"),
        *SCOPE_KEY,
        "attr_seq",
        *SAMPLE_COLUMNS,
        *GATEWAY_GROUP_KEY,
    )


def stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the updates stream into readings with estimated quantiles."""
    job = CurrentReadings(
        Inputs(spark, data_dir).stream("updates"),
        make_unique_path(spark, "stream-readings"),
    )
    job.report()
    return with_quantile_columns(
        job.readings.read(), *METRIC_KEY, "metric_count", "gauge_value"
    )


def stream_export_from_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series published from the updates stream, with quantile estimates moved to `quantile_value`."""
    inputs = Inputs(spark, data_dir)
    folder = make_unique_path(spark, "stream-series")
    job = PublishedSeries(
        inputs.stream("updates"), inputs["processes"], folder, FULL_EXPORT
    )
    job.report()
    is_quantile = f"family_type = 'SUMMARY' AND sample_seq < {len(QUANTILES)}"
    series = job.series.read().withColumns(
        {
            "sample_value": expr(f"IF({is_quantile}, NULL, sample_value)"),
            "quantile_value": expr(f"IF({is_quantile}, sample_value, NULL)"),
        }
    )
    return format_output(
        series,
        "process_id",
        "origin",
        "kind",
        "sample_seq",
        *SAMPLE_COLUMNS,
        "quantile_value",
        *GATEWAY_GROUP_KEY,
    )


def stream_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the updates stream into totals by application name, metric and minute."""
    inputs = Inputs(spark, data_dir)
    job = MinuteTotals(
        inputs.stream("updates"),
        inputs["processes"],
        make_unique_path(spark, "stream-totals"),
    )
    job.report()
    return job.totals.read()


def stream_scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest spool file lines as a stream and return a load summary for each file."""
    job = LineLoader(
        Inputs(spark, data_dir).stream("reading_lines"),
        make_unique_path(spark, "stream-spool"),
    )
    job.report()
    return job.accounts()


def stream_gateway_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gateway's current metric families, maintained from the pushes stream."""
    job = ServedFamilies(
        Inputs(spark, data_dir).stream("pushes"),
        make_unique_path(spark, "stream-gateway"),
    )
    job.report()
    return format_output(
        job.families.read(),
        *GATEWAY_GROUP_KEY,
        "family_name",
        "family_type",
        "push_id",
        "pushed_at",
        "sample_count",
        "push_count",
    )


def stream_group_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each group's pushes with a 30-minute inactivity gap."""
    job = GroupSessions(
        Inputs(spark, data_dir).stream("pushes"),
        make_unique_path(spark, "stream-sessions"),
    )
    job.report()
    sessions = job.sessions()
    return format_output(sessions, *sessions.columns)


def stream_collector_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collectors still registered after processing the collector events stream."""
    events = Inputs(spark, data_dir).stream("collector_events")
    job = CollectorRegistry(events, make_unique_path(spark, "stream-collectors"))
    job.report()
    return job.collectors.read()


def stream_heap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for heap usage above 90% in at least three consecutive reports."""
    job = ThresholdAlerts(
        Inputs(spark, data_dir).stream("readings"),
        make_unique_path(spark, "stream-alerts"),
    )
    job.report()
    return job.alerts.read()


def _run_stream_export(
    spark: SparkSession, data_dir: str, tables: list[str]
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    folder = make_unique_path(spark, "stream-export")
    streams = {table: inputs.stream(table) for table in tables}
    job = ReportExport(
        streams,
        inputs["processes"],
        folder,
        RecordingTransport(f"{folder}/recorded"),
        FULL_EXPORT,
    )
    job.report()
    return job.samples.read()
