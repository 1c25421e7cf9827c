"""Streaming results match a single batch run across micro-batches, mid-batch failures and restarts."""

from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from metricloom.operators.accumulate import accumulate_readings
from metricloom.operators.export import (
    build_candidate_series,
    export_samples,
    resolve_published_series,
)
from metricloom.operators.filters import name_and_kind, name_pattern
from metricloom.operators.identity import routes
from metricloom.operators.jmx import find_malformed_beans
from metricloom.operators.pushes import get_current_families
from metricloom.options import ExportOptions, Period
from metricloom.queries import sql, streams
from metricloom.queries.common import FULL_EXPORT, format_output
from metricloom.sinks.table import Table
from metricloom.sinks.transport import RecordingTransport
from metricloom.sources.inputs import Inputs
from metricloom.streaming.exports import (
    ConfiguredExport,
    JmxExport,
    RegisteredExport,
    ReportExport,
)
from metricloom.streaming.job import StreamJob
from metricloom.streaming.pushes import GroupSessions, ServedFamilies
from metricloom.streaming.revisions import CollectorRegistry, ThresholdAlerts
from metricloom.streaming.spool import LineLoader
from metricloom.streaming.updates import CurrentReadings, MinuteTotals, PublishedSeries
from tests.awkward import START, write_tables
from tests.brute_force import (
    QUANTILE_LEVELS,
    is_near_quantile,
    metric_of,
    expected_registered_collectors,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql, select
from tests.stopping import stopped_before_commit


@pytest.fixture
def inputs(spark, awkward_fleet) -> Inputs:
    return Inputs(spark, awkward_fleet)


@pytest.fixture
def run_in_pieces(spark, awkward_fleet, tmp_path):
    """Feed a table to a job in three chunks, last chunk first. Restart for each chunk and fail the second run."""

    def run(table: str, make_job: Callable[..., StreamJob], failing_table: str):
        source_table = pq.read_table(f"{awkward_fleet}/{table}.parquet")
        input_dir = tmp_path / "in" / f"{table}.parquet"
        input_dir.mkdir(parents=True)

        def restart_job():
            job = make_job(
                Inputs(spark, str(input_dir.parent)).stream(table),
                str(tmp_path / "out"),
            )
            job.report()
            return job

        chunk_size = len(source_table) // 3 + 1
        for chunk_index in (2, 0, 1):
            pq.write_table(
                source_table.slice(chunk_index * chunk_size, chunk_size),
                input_dir / f"{chunk_index}.parquet",
            )
            if chunk_index == 0:
                with stopped_before_commit(failing_table):
                    restart_job()
            else:
                job = restart_job()
        return job

    return run


@pytest.fixture
def arrivals(spark, table, tmp_path):
    """Provide a factory that creates an empty input table and returns its stream and a function to append rows."""

    def create_input_stream(name: str):
        input_dir = tmp_path / "in" / f"{name}.parquet"
        input_dir.mkdir(parents=True)
        stream = Inputs(spark, str(input_dir.parent)).stream(name)
        return stream, lambda *rows: table(name, *rows).coalesce(1).write.parquet(
            str(input_dir), mode="append"
        )

    return create_input_stream


def assert_matches_expected(actual_df, inputs: Inputs, query_name: str) -> None:
    expected = run_sql(inputs.folder, sql.load_statement(query_name))
    assert_same_rows(format_output(actual_df, *expected.column_names), expected)


def test_export_matches_batch_when_streams_advance_at_different_rates(
    spark, inputs, tmp_path
):
    for num_files, table in enumerate(FULL_EXPORT.source_tables, start=1):
        inputs[table].repartition(num_files).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    throttled_streams = {
        name: Inputs(spark, str(tmp_path)).stream(name, bytes_per_batch=1)
        for name in FULL_EXPORT.source_tables
    }
    recorder = RecordingTransport(str(tmp_path / "recorded"))
    job = ReportExport(
        throttled_streams,
        inputs["processes"],
        str(tmp_path / "out"),
        recorder,
        FULL_EXPORT,
    )
    job.report()
    assert recorder.requests(spark).count() > 2 * job.receipts.read().count()
    assert_matches_expected(job.samples.read(), inputs, "export_once")


def test_late_collector_events_revise_reports_from_their_snapshot_onward(
    spark, table, arrivals, tmp_path
):
    (readings, append_readings), (events, append_events) = arrivals(
        "readings"
    ), arrivals("collector_events")
    recorder = RecordingTransport(str(tmp_path / "recorded"))

    def make_reading(snapshot_id: int) -> dict:
        report = {
            "process_id": 1,
            "snapshot_id": snapshot_id,
            "reported_at": START + timedelta(seconds=snapshot_id),
        }
        return report | {
            "kind": "counter",
            "metric_name": "a",
            "metric_count": snapshot_id,
        }

    def make_event(snapshot_id: int, kind: str) -> dict:
        return {
            "event_id": snapshot_id,
            "process_id": 1,
            "snapshot_id": snapshot_id,
            "event_kind": kind,
            "collector_seq": 0,
        }

    def restart_and_get_snapshot_ids() -> list[int]:
        job = RegisteredExport(
            {"readings": readings},
            events,
            table("processes"),
            str(tmp_path / "out"),
            recorder,
        )
        job.report()
        return sorted(row.snapshot_id for row in job.samples.read().collect())

    append_readings(*map(make_reading, range(1, 6)))
    append_events(make_event(3, "unregister"))
    assert restart_and_get_snapshot_ids() == [1, 2]

    append_events(
        make_event(2, "clear"),
        make_event(3, "unregister"),
        make_event(5, "register"),
        make_event(5, "register"),
    )
    with stopped_before_commit("events"):
        restart_and_get_snapshot_ids()
    append_readings(make_reading(6))
    assert restart_and_get_snapshot_ids() == [1, 5, 6]
    sent_snapshot_ids = [
        request.snapshot_id
        for request in recorder.requests(spark).orderBy("send_order").collect()
    ]
    assert sent_snapshot_ids == [1, 2, 5, 5, 6]


def test_jmx_export(inputs, run_in_pieces):
    processes_df = inputs["processes"]
    job = run_in_pieces(
        "jmx_attributes",
        lambda stream, output_dir: JmxExport(
            stream, processes_df, output_dir, host_instance=True
        ),
        "attributes",
    )
    assert_matches_expected(
        job.samples.read().withColumnRenamed("sample_seq", "attr_seq"),
        inputs,
        "stream_export_jmx",
    )
    assert_same_rows(
        job.quarantine.read(), find_malformed_beans(inputs["jmx_attributes"])
    )


def test_current_readings(inputs, run_in_pieces):
    readings = collect_rows(
        run_in_pieces("updates", CurrentReadings, "readings").readings.read()
    )
    expected = select(inputs.folder, "SELECT * FROM accumulated")
    amounts_by_metric = {metric_of(row): row.pop("amounts") for row in expected}
    for row in readings:
        estimates = row.pop("quantiles")
        observations = amounts_by_metric[metric_of(row)]
        assert (estimates is None) == (observations is None)
        for estimate, level in zip(
            estimates or [], QUANTILE_LEVELS.values(), strict=False
        ):
            assert is_near_quantile(estimate, observations, level, 0.01, 0.01)
    assert_same_rows(readings, expected)


def test_published_series(inputs, run_in_pieces):
    processes_df = inputs["processes"]
    job = run_in_pieces(
        "updates",
        lambda stream, output_dir: PublishedSeries(
            stream, processes_df, output_dir, FULL_EXPORT
        ),
        "series",
    )
    # With so few observations per metric, the sketches are exact.
    expected_df = resolve_published_series(
        build_candidate_series(accumulate_readings(inputs["updates"]), FULL_EXPORT),
        routes(processes_df),
    )
    assert_same_rows(job.series.read(), expected_df)


def test_minute_totals(inputs, run_in_pieces):
    job = run_in_pieces(
        "updates",
        lambda stream, output_dir: MinuteTotals(
            stream, inputs["processes"], output_dir
        ),
        "totals",
    )
    assert_matches_expected(job.totals.read(), inputs, "stream_window_totals")


def test_line_loader(inputs, run_in_pieces):
    job = run_in_pieces("reading_lines", LineLoader, "tallies")
    assert_matches_expected(job.accounts(), inputs, "stream_scan_readings")
    for output_table, condition in (
        (job.store.readings, "status = 'loaded'"),
        (job.store.quarantine, "process_id IS NULL"),
    ):
        expected = select(
            inputs.folder, f"SELECT line_id FROM judged_lines WHERE {condition}"
        )
        assert_same_rows(output_table.read().select("line_id"), expected)


def test_served_families(inputs, run_in_pieces):
    families_df = run_in_pieces("pushes", ServedFamilies, "families").families.read()
    assert_matches_expected(families_df, inputs, "stream_gateway_state")
    assert_same_rows(
        families_df.drop("push_count"), get_current_families(inputs["pushes"])
    )


def test_group_sessions(inputs, run_in_pieces):
    assert_matches_expected(
        run_in_pieces("pushes", GroupSessions, "spans").sessions(),
        inputs,
        "stream_group_sessions",
    )


def test_threshold_alerts(inputs, run_in_pieces):
    assert_matches_expected(
        run_in_pieces("readings", ThresholdAlerts, "alerts").alerts.read(),
        inputs,
        "stream_heap_alerts",
    )


def test_collector_registry(inputs, run_in_pieces):
    job = run_in_pieces("collector_events", CollectorRegistry, "collectors")
    assert_same_rows(
        job.collectors.read(), expected_registered_collectors(inputs.folder)
    )


def test_full_fleet_series_match_sql_within_quantile_tolerance(spark, ordinary_fleet):
    amounts_by_metric = {
        metric_of(row): row["amounts"]
        for row in select(ordinary_fleet, "SELECT * FROM accumulated")
    }
    series = collect_rows(streams.stream_export_from_updates(spark, ordinary_fleet))
    expected = collect_rows(
        run_sql(ordinary_fleet, sql.load_statement("export_from_updates"))
    )
    for row in expected:
        if row["family_type"] == "SUMMARY" and row["sample_seq"] < 6:
            row["sample_value"] = None
    for row in series:
        estimate = row.pop("quantile_value")
        assert (estimate is None) != (row["sample_value"] is None)
        if estimate is not None:
            observations = amounts_by_metric[
                row["process_id"], row["origin"], row["kind"]
            ]
            level = list(QUANTILE_LEVELS.values())[row["sample_seq"]]
            assert is_near_quantile(
                estimate * (1e9 if row["kind"] == "timer" else 1),
                observations,
                level,
                0.01,
                0.01,
            )
    assert_same_rows(series, expected)


def test_running_export_resends_changed_reports_and_skips_duplicates(
    spark, table, arrivals, tmp_path
):
    stream, append_rows = arrivals("readings")
    recorder = RecordingTransport(str(tmp_path / "recorded"))
    options = ExportOptions(timestamps=True)
    job = ReportExport(
        {"readings": stream},
        table("processes"),
        str(tmp_path / "out"),
        recorder,
        options,
    )
    base_reading = {
        "process_id": 1,
        "snapshot_id": 1,
        "reported_at": START,
        "kind": "histogram",
    }
    low_priority_row = base_reading | {
        "metric_name": "a.b",
        "metric_count": 1,
        "quantiles": [1.0] * 6,
    }
    high_priority_row = base_reading | {"metric_name": "a_b", "metric_count": 2}

    query = job.start(Period(1, "SECONDS"))
    try:
        for row, sample_count, request_count in (
            (low_priority_row, 7, 1),
            (low_priority_row, 7, 1),
            (high_priority_row, 1, 2),
        ):
            append_rows(row)
            job.report()
            assert (job.samples.read().count(), recorder.requests(spark).count()) == (
                sample_count,
                request_count,
            )
        with pytest.raises(RuntimeError):
            job.start()
    finally:
        job.stop()
    assert not query.isActive
    assert job.samples.read().select("sample_value", "timestamp_ms").first() == (
        2.0,
        START.timestamp() * 1000,
    )


def test_falls_back_to_colliding_gauge_when_published_gauge_becomes_non_numeric(
    table, arrivals, tmp_path
):
    stream, append_rows = arrivals("updates")
    job = PublishedSeries(stream, table("processes"), str(tmp_path / "out"))
    steps = [
        ("a_b", {"num": 1.0}, [("a_b", 1.0)]),
        ("a.b", {"num": 2.0}, [("a_b", 1.0)]),
        ("a_b", {"text": "off"}, [("a.b", 2.0)]),
        ("a.b", None, []),
    ]
    for seq, (name, gauge, expected) in enumerate(steps):
        append_rows(
            {
                "process_id": 1,
                "metric_name": name,
                "kind": "gauge",
                "ts": START,
                "seq": seq,
                "gauge": gauge,
            }
        )
        job.report()
        assert job.series.read().select("origin", "sample_value").collect() == expected


def test_pushes_only_changed_families(spark, table, arrivals, tmp_path):
    stream, append_rows = arrivals("updates")
    recorder = RecordingTransport(str(tmp_path / "recorded"))
    job = PublishedSeries(
        stream, table("processes"), str(tmp_path / "out"), transport=recorder
    )
    meter_update = {"process_id": 1, "kind": "meter", "ts": START, "amount": 2}
    append_rows(
        meter_update | {"seq": 1, "metric_name": "a"},
        meter_update | {"seq": 2, "metric_name": "b"},
    )
    job.report()
    append_rows(
        meter_update | {"seq": 2, "metric_name": "b"},
        meter_update | {"seq": 3, "metric_name": "a"},
    )
    job.report()
    bodies = [
        row.body.splitlines()
        for row in recorder.requests(spark).orderBy("snapshot_id").collect()
    ]
    samples = [[line for line in body if not line.startswith("#")] for body in bodies]
    assert samples == [["a_total 2.0", "b_total 2.0"], ["a_total 4.0"]]


def test_late_reading_retracts_alert_with_custom_options(arrivals, tmp_path: Path):
    def make_reading(snapshot_id: int, value: float) -> dict:
        key = {"process_id": 1, "snapshot_id": snapshot_id, "metric_name": "disk.full"}
        return key | {"reported_at": START, "kind": "gauge", "gauge": {"num": value}}

    stream, append_rows = arrivals("readings")
    job = ThresholdAlerts(
        stream, str(tmp_path / "out"), name_ending="full", threshold=0.5, run_length=2
    )
    append_rows(make_reading(1, 0.6), make_reading(3, 0.7))
    job.report()
    assert job.alerts.read().select(
        "first_snapshot_id", "reading_count", "peak"
    ).collect() == [(1, 2, 0.7)]
    append_rows(make_reading(2, 0.5))
    job.report()
    assert job.alerts.read().isEmpty()


def test_configured_export_across_micro_batches_and_restarts(
    spark, inputs, run_in_pieces, tmp_path
):
    recorder = RecordingTransport(str(tmp_path / "recorded"))
    other_inputs = (
        inputs.stream("jmx_attributes"),
        inputs["processes"],
        inputs["sink_properties"],
    )
    job = run_in_pieces(
        "readings",
        lambda stream, output_dir: ConfiguredExport(
            stream, *other_inputs, output_dir, recorder, name_and_kind
        ),
        "rows",
    )
    assert_matches_expected(
        job.with_gateways(job.samples.read()), inputs, "stream_export_configured"
    )
    assert_same_rows(
        job.quarantine.read(), find_malformed_beans(inputs["jmx_attributes"])
    )
    columns = ["process_id", "snapshot_id", "url"]
    expected_pushes = run_sql(inputs.folder, sql.load_statement("push_configured"))
    assert_same_rows(
        job.receipts.read().select(columns), expected_pushes.select(columns)
    )
    assert not (Path(job.folder) / "checkpoint/state").exists()


def test_latest_report_is_resent_after_late_row_updates_older_report(
    spark, table, arrivals, tmp_path
):
    def make_reading(snapshot_id: int, name: str) -> dict:
        key = {
            "process_id": 1,
            "snapshot_id": snapshot_id,
            "metric_name": name,
            "kind": "counter",
        }
        return key | {
            "reported_at": START + timedelta(seconds=7 * snapshot_id),
            "metric_count": snapshot_id,
        }

    stream, append_rows = arrivals("readings")
    recorder = RecordingTransport(str(tmp_path / "recorded"))
    options = ExportOptions(
        labels="env=test", metric_filter=name_pattern, filter_options={"regex": "[ab]"}
    )
    job = ReportExport(
        {"readings": stream},
        table("processes"),
        str(tmp_path / "out"),
        recorder,
        options,
    )
    job.delivery.wave_size = 2
    for rows in (
        [make_reading(3, "a"), make_reading(1, "a"), make_reading(2, "a")],
        [make_reading(1, "b"), make_reading(4, "unwanted")],
    ):
        append_rows(*rows)
        job.report()
    sent_requests = recorder.requests(spark).orderBy("send_order").collect()
    assert [(request.send_order, request.snapshot_id) for request in sent_requests] == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 1),
        (5, 3),
    ]
    assert sent_requests[-1].body.endswith('a{env="test",} 3.0\n')


def test_micro_batches_preserve_sketch_accuracy_and_read_only_affected_buckets(
    spark, tmp_path
):
    def write_batch(batch_id: int, updates: list[tuple]) -> None:
        staged_file = (
            write_tables(tmp_path / str(batch_id), {"updates": updates})
            / "updates.parquet"
        )
        (input_dir / f"{batch_id:02d}.parquet").write_bytes(staged_file.read_bytes())

    input_dir = tmp_path / "in" / "updates.parquet"
    input_dir.mkdir(parents=True)
    throttled_stream = Inputs(spark, str(input_dir.parent)).stream(
        "updates", bytes_per_batch=1
    )
    job = CurrentReadings(throttled_stream, str(tmp_path / "out"))
    write_batch(0, [(10**6, "far", "counter", START, 1, 1, None)])
    job.report()
    unaffected_files = {
        file: file.read_bytes()
        for file in Path(job.folder).glob("*/_data/*/_bucket=*/*.parquet")
    }

    amounts = [seq * seq % 100_003 + 10 * seq for seq in range(20_000)]
    timer_updates = [
        (1, "t", "timer", START, seq, amount, None)
        for seq, amount in enumerate(amounts)
    ]
    for file in unaffected_files:
        file.write_bytes(b"deliberately unreadable")
    for batch_id in range(1, 21):
        write_batch(
            batch_id,
            timer_updates[max(1000 * batch_id - 1100, 0) : 1000 * batch_id]
            + timer_updates[:10],
        )
        if batch_id == 3:
            job.report()
            for file, content in unaffected_files.items():
                file.write_bytes(content)
    job.report()

    timer = job.readings.read().filter("process_id = 1").first()
    assert (len(unaffected_files), timer.metric_count, job.seen.read().count()) == (
        2,
        20_000,
        20_000 // 64 + 2,
    )
    for estimate, level in zip(timer.quantiles, QUANTILE_LEVELS.values(), strict=True):
        assert is_near_quantile(estimate, sorted(amounts), level, 0.01)
