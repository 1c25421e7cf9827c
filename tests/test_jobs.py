"""Tests for batch job outputs, failure recovery and idempotency."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from metricloom.functions.times import on_utc_date
from metricloom.model import GATEWAY_GROUP_KEY
from metricloom.operators.accumulate import periodic_readings
from metricloom.operators.pushes import get_current_families, explode_family_samples
from metricloom.options import ExportOptions, Period
from metricloom.plans.backfill import run_backfill
from metricloom.plans.catalog import MetricCatalog
from metricloom.plans.export import (
    build_export_samples,
    run_export,
    run_export_from_updates,
)
from metricloom.plans.gateway import GatewayState
from metricloom.plans.history import run_downsampling
from metricloom.plans.spool import run_line_load, run_line_merge
from metricloom.queries import sql
from metricloom.queries.common import FULL_EXPORT
from metricloom.sinks.table import Table
from metricloom.sources.inputs import Inputs
from tests.awkward import START
from tests.comparing import assert_same_rows, collect_rows, run_sql, select
from tests.stopping import stopped_before_commit


@pytest.fixture
def inputs(spark, awkward_fleet) -> Inputs:
    return Inputs(spark, awkward_fleet)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def stored(spark, folder):
    return lambda name: Table(spark, f"{folder}/{name}").read()


def test_export_quarantines_invalid_rows_and_is_idempotent(inputs, folder, stored):
    first_run = collect_rows(run_export(inputs, folder, FULL_EXPORT))
    run_export(inputs, folder, FULL_EXPORT)
    assert_same_rows(stored("samples"), first_run)
    invalid_sql = "SELECT process_id, 'invalid ' || spec_kind || '_spec' AS reason FROM specs WHERE status = 'invalid'"
    assert_same_rows(
        stored("quarantine/processes").drop("spec"), select(inputs.folder, invalid_sql)
    )
    key = "process_id, snapshot_id, attr_seq"
    malformed = select(
        inputs.folder,
        f"SELECT {key} FROM jmx_attributes EXCEPT SELECT {key} FROM beans",
    )
    assert_same_rows(stored("quarantine/attributes").select(key.split(", ")), malformed)


def test_disabled_collectors_do_not_require_input_tables(
    spark, awkward_fleet, tmp_path, folder
):
    for name in ("processes", "jmx_attributes"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{awkward_fleet}/{name}.parquet")
    options = ExportOptions(registry=False, jmx=True, own_collectors=False)
    samples = run_export(Inputs(spark, str(tmp_path)), folder, options)
    assert samples.select("collector_seq").distinct().collect() == [(1,)]


def test_timestamps_apply_only_to_built_in_collectors(inputs):
    samples = build_export_samples(inputs, ExportOptions(jmx=True, timestamps=True))
    assert {
        row.timestamp_ms for row in samples.filter("collector_seq > 1").collect()
    } == {None, 5}
    timestamps = (
        samples.filter("collector_seq <= 1")
        .select("process_id", "snapshot_id", "timestamp_ms")
        .distinct()
    )
    expected_sql = """SELECT process_id, snapshot_id, greatest(registry_ms, jmx_ms) AS timestamp_ms
        FROM report_times SEMI JOIN routes USING (process_id)"""
    assert_same_rows(timestamps, select(inputs.folder, expected_sql))


def test_updates_of_unknown_kind_are_quarantined_once(inputs, folder, stored):
    run_export_from_updates(inputs, folder)
    expected = select(
        inputs.folder, "SELECT seq FROM updates EXCEPT SELECT seq FROM update_rows"
    )
    assert_same_rows(stored("quarantine/updates").select("seq"), expected)


def test_backfill_skips_committed_days_and_reprocesses_uncommitted_day(
    spark, inputs, folder
):
    first_day = run_backfill(inputs, folder, FULL_EXPORT, max_days=1)
    assert first_day.select("report_date").distinct().count() == 1
    with stopped_before_commit("samples"):
        run_backfill(inputs, folder, FULL_EXPORT)

    backfilled = run_backfill(inputs, folder, FULL_EXPORT)
    assert_same_rows(
        backfilled.drop("report_date"), build_export_samples(inputs, FULL_EXPORT)
    )
    assert set(first_day.inputFiles()) < set(backfilled.inputFiles())
    assert all("/report_date=" in file for file in backfilled.inputFiles())
    assert set(run_backfill(inputs, folder, FULL_EXPORT).inputFiles()) == set(
        backfilled.inputFiles()
    )


def test_line_load_is_idempotent(inputs, folder, stored):
    for _ in range(2):
        statuses = run_line_load(inputs["reading_lines"], folder).select(
            "line_id", "status"
        )
        assert_same_rows(
            statuses, select(inputs.folder, "SELECT line_id, status FROM judged_lines")
        )
        loaded_sql = "SELECT line_id, reported_at::DATE AS report_date FROM judged_lines WHERE status = 'loaded'"
        assert_same_rows(
            stored("readings").select("line_id", "report_date"),
            select(inputs.folder, loaded_sql),
        )
        invalid_sql = """SELECT reading_lines.*, status AS reason FROM judged_lines JOIN reading_lines USING (line_id)
            WHERE process_id IS NULL"""
        assert_same_rows(stored("quarantine/lines"), select(inputs.folder, invalid_sql))


def test_line_merge_is_resumable_and_idempotent(inputs, folder):
    def merge():
        return run_line_merge(inputs["readings"], inputs["reading_lines"], folder)

    with stopped_before_commit("readings", commits_allowed=1):
        merge()
    merged = merge()
    columns = ["process_id", "snapshot_id", "metric_name", "metric_count", "outcome"]
    expected = run_sql(inputs.folder, sql.load_statement("merge_spooled_readings"))
    assert_same_rows(merged.select(columns), expected.select(columns))
    assert_same_rows(merge(), merged)


def test_daily_merges_resume_and_match_compacted_state(spark, inputs, folder):
    pushes = inputs["pushes"]
    merge_summary = GatewayState(spark, folder).merge(pushes, before=date(2025, 3, 4))
    assert {row.logged_date for row in merge_summary.collect()} == {date(2025, 3, 3)}
    with stopped_before_commit("families", commits_allowed=1):
        GatewayState(spark, folder).merge(pushes)
    state = GatewayState(spark, folder)
    state.merge(pushes)
    state.merge_day(pushes, START.date())
    assert_same_rows(
        state.merge(pushes),
        run_sql(inputs.folder, sql.load_statement("merge_gateway_state")),
    )
    assert_same_rows(
        state.samples(), explode_family_samples(get_current_families(pushes))
    )


def test_expiry_archives_samples_exactly_once(spark, inputs, folder):
    pushes = inputs["pushes"]
    ttl = timedelta(minutes=30)
    GatewayState(spark, folder).rebuild(pushes)
    with stopped_before_commit("families"):
        GatewayState(spark, folder).expire(pushes, ttl)

    all_samples = explode_family_samples(get_current_families(pushes))
    for _ in range(2):
        state = GatewayState(spark, folder)
        expired = state.expire(pushes, ttl).filter("expired")
        assert not state.archive.read().isEmpty() and not state.samples().isEmpty()
        assert_same_rows(
            state.archive.read(),
            all_samples.join(expired, list(GATEWAY_GROUP_KEY), "left_semi"),
        )
        assert_same_rows(
            state.samples(),
            all_samples.join(expired, list(GATEWAY_GROUP_KEY), "left_anti"),
        )


def test_catalog_merge_is_order_independent_resumable_and_idempotent(
    spark, inputs, folder
):
    def merge(day: int):
        readings = inputs["readings"].filter(
            on_utc_date("reported_at", date(2025, 3, day))
        )
        return MetricCatalog(spark, folder).merge(readings)

    with stopped_before_commit("entries"):
        merge(4)
    for day in (5, 3, 5):
        merge(day)
    assert_same_rows(
        merge(4), run_sql(inputs.folder, sql.load_statement("metric_catalog"))
    )


def test_downsampled_gauges_are_partitioned_by_bucket_size_and_date(inputs, folder):
    partitions = {
        Path(file).parts[-3:-1]
        for file in run_downsampling(inputs, folder).inputFiles()
    }
    assert partitions == {
        (f"bucket_seconds={seconds}", f"bucket_date=2025-03-0{day}")
        for seconds in (300, 3600)
        for day in (3, 4, 5)
    }


def test_reports_use_configured_period(table):
    update = {"process_id": 1, "metric_name": "m", "kind": "counter", "amount": 1}
    updates = table(
        "updates",
        *(
            update | {"seq": s, "ts": START + timedelta(seconds=s)}
            for s in (0, 59, 60, 300)
        ),
    )
    reports = collect_rows(
        periodic_readings(updates, Period(1, "Minutes")).orderBy("snapshot_id")
    )
    counts = [
        ((row["reported_at"] - START).seconds, row["metric_count"]) for row in reports
    ]
    assert counts == [(60, 2), (120, 3), (360, 4)]


def reading(snapshot_id: int, name: str, seconds_after_midnight: int) -> dict:
    reported_at = datetime(2025, 3, 4, tzinfo=UTC) + timedelta(
        seconds=seconds_after_midnight
    )
    key = {"process_id": 1, "snapshot_id": snapshot_id, "metric_name": name}
    return key | {"reported_at": reported_at, "kind": "counter", "metric_count": 1}


def test_backfill_ingests_late_rows_and_stores_report_spanning_midnight_once(
    spark, table, tmp_path, folder
):
    def append_and_backfill(*readings: dict, before: date | None = None) -> list[tuple]:
        table("readings", *readings).coalesce(1).write.parquet(
            str(tmp_path / "in put/readings.parquet"), mode="append"
        )
        samples = run_backfill(
            Inputs(spark, str(tmp_path / "in put")), folder, options, before=before
        )
        return sorted(
            samples.selectExpr("day(report_date)", "snapshot_id", "origin").collect()
        )

    options = ExportOptions(own_collectors=False)
    table("processes").write.parquet(str(tmp_path / "in put/processes.parquet"))
    initial = append_and_backfill(
        reading(1, "a", -60), reading(2, "a", -1), before=date(2025, 3, 4)
    )
    assert initial == [(3, 1, "a"), (3, 2, "a")]
    updated = append_and_backfill(
        reading(0, "a", -90), reading(1, "b", -59), reading(2, "b", 1)
    )
    assert updated == [(3, 0, "a"), (3, 1, "a"), (3, 1, "b"), (4, 2, "a"), (4, 2, "b")]


def test_catalog_counts_late_rows_for_merged_day_once(spark, table, folder):
    def merge(*readings: dict) -> list[tuple]:
        entries = MetricCatalog(spark, folder).merge(table("readings", *readings))
        return sorted(
            entries.selectExpr(
                "base_name", "second(first_seen)", "reading_count", "process_count"
            ).collect()
        )

    assert merge(reading(2, "a", 20)) == [("a", 20, 1, 1)]
    late_batch = [
        reading(1, "a", 10),
        reading(2, "a", 20),
        reading(65, "a", 30) | {"process_id": 2},
        reading(1, "b", 10),
    ]
    assert (
        merge(*late_batch) == merge(late_batch[0]) == [("a", 10, 3, 2), ("b", 10, 1, 1)]
    )
