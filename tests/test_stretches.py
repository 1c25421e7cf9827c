"""Large exports co-locate consecutive reports from a process while still handling each report independently."""

from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_millis

from metricloom.analytics.lint import lint_samples
from metricloom.operators import reports
from metricloom.options import ExportOptions, RenameRule
from metricloom.plans.export import build_export_samples
from metricloom.sinks import delivery
from metricloom.sinks.table import Table
from metricloom.sinks.transport import RecordingTransport
from metricloom.sources.inputs import SCHEMAS, Inputs
from metricloom.streaming.exports import ConfiguredExport, ReportExport
from tests.awkward import START
from tests.test_shuffles import get_shuffle_columns

PROCESSES = (1, 2)
NUMBERS = range(96)
NAMES = ("calls", "queue")
REPORT_KEYS = [
    (process_id, snapshot_id) for process_id in PROCESSES for snapshot_id in NUMBERS
]


@pytest.fixture(scope="module")
def long_lived_fleet(spark, tmp_path_factory) -> str:
    """Write synthetic data for two processes, with counters equal to the snapshot ID and decreasing timestamps."""
    readings = [
        {
            "process_id": process_id,
            "snapshot_id": snapshot_id,
            "reported_at": START - timedelta(seconds=snapshot_id),
        }
        | {"metric_name": name, "kind": "counter", "metric_count": snapshot_id}
        for process_id, snapshot_id in REPORT_KEYS
        for name in NAMES
    ]
    settings = {
        "pushgateway-enable-timestamp": "true",
        "pushgateway-address": "own.invalid:1",
    }
    tables = {
        "readings": readings + readings[::7],
        "processes": [
            {"process_id": process_id, "job_namespace": f"job{process_id}"}
            for process_id in PROCESSES
        ],
        "sink_properties": [
            (1, line_number, *setting)
            for line_number, setting in enumerate(settings.items())
        ],
        "collector_events": [
            (1, 1, 5, "unregister", 0, None),
            (2, 1, 21, "register", 0, None),
        ],
        "jmx_attributes": [],
        "samples": [],
    }
    input_dir = tmp_path_factory.mktemp("long-lived")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{input_dir}/{name}.parquet"
        )
    return str(input_dir)


@pytest.fixture
def inputs(spark, long_lived_fleet, monkeypatch) -> Inputs:
    """Return the fleet inputs with thresholds lowered to exercise the large-input code path."""
    monkeypatch.setattr(reports, "ROWS_PER_TASK", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return Inputs(session, long_lived_fleet)


@pytest.fixture
def recorder(tmp_path) -> RecordingTransport:
    return RecordingTransport(str(tmp_path / "recorded"))


def assert_partitioned_by_report_range(
    df: DataFrame, location_expr: str = "input_file_name()"
) -> None:
    """Assert that each range of 16 reports shares one file or partition, and that each process spans several."""
    range_locations = set(
        df.selectExpr("process_id", "snapshot_id div 16", location_expr).collect()
    )
    assert len(range_locations) == len(
        {(process_id, range_id) for process_id, range_id, _ in range_locations}
    )
    assert all(
        len(
            {
                location
                for process_id, _, location in range_locations
                if process_id == target_id
            }
        )
        > 1
        for target_id in PROCESSES
    )


def test_stream_colocates_consecutive_reports(inputs, recorder, tmp_path):
    options = ExportOptions(jmx=True)
    streams = {table: inputs.stream(table) for table in options.source_tables}
    job = ReportExport(streams, inputs["processes"], str(tmp_path), recorder, options)
    job.report()
    samples = (
        job.samples.read()
        .select("job", "snapshot_id", "sample_name", "sample_value")
        .collect()
    )
    assert sorted(samples) == [
        (f"job{process_id}", snapshot_id, name, snapshot_id)
        for process_id, snapshot_id in REPORT_KEYS
        for name in NAMES
    ]
    assert_partitioned_by_report_range(job.samples.read())
    assert_partitioned_by_report_range(job.delivery.requests.read())


def test_configured_stream_preserves_per_report_timestamps(inputs, recorder, tmp_path):
    streams = inputs.stream("readings"), inputs.stream("jmx_attributes")
    job = ConfiguredExport(
        *streams,
        inputs["processes"],
        inputs["sink_properties"],
        str(tmp_path),
        recorder,
    )
    job.report()
    ages_df = job.samples.read().select(
        "process_id", "snapshot_id", unix_millis(lit(START)) - col("timestamp_ms")
    )
    expected = [
        (process_id, snapshot_id, 1000 * snapshot_id if process_id == 1 else None)
        for process_id, snapshot_id in REPORT_KEYS
        for _ in NAMES
    ]
    assert sorted(ages_df.collect()) == expected
    assert_partitioned_by_report_range(job.samples.read())
    assert_partitioned_by_report_range(job.delivery.requests.read())


def test_stream_clusters_stored_rows_by_series(inputs, recorder, tmp_path):
    job = ReportExport(
        {"readings": inputs.stream("readings")},
        inputs["processes"],
        str(tmp_path),
        recorder,
    )
    job.report()
    files = [
        file
        for data_dir in job.rows.plain_folders()
        for file in Path(data_dir).rglob("*.parquet")
    ]
    metric_names = [
        row["metric_name"]
        for file in files
        for row in pq.ParquetFile(file).read()["readings"].to_pylist()
    ]
    assert len(metric_names) == len(REPORT_KEYS) * len(NAMES)
    assert len(list(groupby(metric_names))) <= len(metric_names) / 8


def test_small_batch_shuffles_request_bodies_once(
    inputs, recorder, tmp_path, monkeypatch
):
    shuffles = []
    original_materialize = delivery.materialize

    def materialize_spy(wave_df: DataFrame) -> DataFrame:
        shuffles.extend(get_shuffle_columns(wave_df))
        return original_materialize(wave_df)

    monkeypatch.setattr(delivery, "materialize", materialize_spy)
    inputs.spark.conf.set(
        "spark.sql.shuffle.partitions", inputs.spark.sparkContext.defaultParallelism + 1
    )
    requests_df = inputs.spark.range(3).selectExpr(
        "1L AS process_id",
        "id AS snapshot_id",
        "timestamp_seconds(id) AS reported_at",
        "'j' AS job",
        "array(named_struct('name', 'a', 'value', 'b')) AS group_key",
        "'http://gate.invalid' AS gateway_url",
        "'POST' AS http_method",
        "'/metrics' AS request_path",
        "'' AS body",
    )
    stream_delivery = delivery.StreamDelivery(inputs.spark, str(tmp_path), recorder)
    stream_delivery.send(requests_df)
    assert sorted(
        stream_delivery.receipts.read().select("snapshot_id", "send_order").collect()
    ) == [(0, 1), (1, 2), (2, 3)]
    assert sum("body" in columns for columns in shuffles) == 1


def test_series_repeated_within_report_range_is_not_flagged_as_duplicate(inputs):
    problems_df = lint_samples(
        build_export_samples(
            inputs, ExportOptions(jmx=True, rename=RenameRule("queue", "9lives"))
        )
    )
    actual = problems_df.select(
        "process_id", "snapshot_id", "sample_name", "problem"
    ).collect()
    assert sorted(actual) == [
        (*report_key, "9lives", "bad_name") for report_key in REPORT_KEYS
    ]
    assert_partitioned_by_report_range(problems_df, "spark_partition_id()")
