"""Test that approximate aggregates stay within their documented error bounds."""

import math
from bisect import insort
from collections import defaultdict

import pytest

from metricloom.analytics.summaries import roll_up_histograms, approx_quantiles
from metricloom.plans.history import run_latency_rollup
from metricloom.queries import audits, monitoring
from metricloom.sinks.table import Table
from metricloom.sources.inputs import Inputs
from tests.brute_force import QUANTILE_LEVELS, is_near_quantile, metric_of
from tests.comparing import assert_same_rows, collect_rows, select

OBSERVATIONS_SQL = (
    "FROM update_rows WHERE kind IN ('histogram', 'timer') AND amount IS NOT NULL"
)


@pytest.fixture
def observed(fleet) -> dict[tuple, list[dict]]:
    by_metric = defaultdict(list)
    for row in select(fleet, f"SELECT * {OBSERVATIONS_SQL} ORDER BY amount"):
        by_metric[metric_of(row)].append(row)
    return by_metric


def assert_quantiles_sorted(row: dict) -> None:
    estimates = [row[name] for name in QUANTILE_LEVELS if name in row]
    assert estimates == sorted(estimates)


def test_approx_quantiles(spark, fleet, observed):
    rows = collect_rows(monitoring.approx_summary_quantiles(spark, fleet))
    assert sorted(map(metric_of, rows)) == sorted(observed)
    for row in rows:
        amounts = [update["amount"] for update in observed[metric_of(row)]]
        assert row["observation_count"] == len(amounts)
        assert all(
            is_near_quantile(row[name], amounts, level, 0.001)
            for name, level in QUANTILE_LEVELS.items()
        )
        assert_quantiles_sorted(row)


def test_approx_quantiles_when_input_exceeds_sketch_capacity(spark):
    updates = spark.range(300_000, numPartitions=7).selectExpr(
        "1L AS process_id",
        "'m' AS metric_name",
        "'timer' AS kind",
        "id AS seq",
        "now() AS ts",
        "id AS amount",
    )
    [row] = approx_quantiles(updates).collect()
    assert row.quantiles == pytest.approx(
        [level * 300_000 for level in QUANTILE_LEVELS.values()], abs=300
    )


def test_decayed_quantiles(spark, fleet, observed):
    rows = collect_rows(monitoring.decayed_quantiles(spark, fleet))
    assert sorted(map(metric_of, rows)) == sorted(observed)
    for row in rows:
        updates = observed[metric_of(row)]
        assert (row["observation_count"], row["last_ts"]) == (
            len(updates),
            max(update["ts"] for update in updates),
        )
        weights = [
            (
                update["amount"],
                math.exp(-0.015 * (row["last_ts"] - update["ts"]).total_seconds()),
            )
            for update in updates
        ]
        total = sum(weight for _, weight in weights)
        for name, level in QUANTILE_LEVELS.items():
            assert row[name] in dict(weights)
            assert (
                sum(weight for amount, weight in weights if amount < row[name])
                <= (level + 0.001) * total
            )
            assert (
                sum(weight for amount, weight in weights if amount <= row[name])
                >= (level - 0.001) * total
            )
        assert_quantiles_sorted(row)


def test_running_quantiles(spark, fleet, observed):
    rows = collect_rows(monitoring.periodic_quantiles(spark, fleet))
    reports = {(metric_of(row), row["reported_at"]): row for row in rows}
    assert len(reports) == len(rows)
    for metric, updates in observed.items():
        by_tick, seen_amounts = defaultdict(list), []
        for update in updates:
            by_tick[update["tick"]].append(update["amount"])
        for tick, amounts in sorted(by_tick.items()):
            for amount in amounts:
                insort(seen_amounts, amount)
            row = reports.pop((metric, tick))
            assert row["observation_count"] == len(seen_amounts)
            assert all(
                is_near_quantile(row[name], seen_amounts, level, 0.01, 0.01)
                for name, level in QUANTILE_LEVELS.items()
            )
            assert_quantiles_sorted(row)
    assert not reports


def test_fleet_quantiles_roll_up_from_stored_histograms(spark, fleet, tmp_path):
    periods = select(
        fleet,
        f"""SELECT base_name, grain, date_trunc(grain, ts) AS start, list(amount ORDER BY amount) AS amounts
        FROM (SELECT * {OBSERVATIONS_SQL} AND kind = 'timer'), unnest(['hour', 'day']) grains(grain) GROUP BY ALL""",
    )
    amounts_by_period = {
        (period["base_name"], period["grain"], period["start"]): period["amounts"]
        for period in periods
    }
    rows = collect_rows(run_latency_rollup(Inputs(spark, fleet), str(tmp_path)))
    assert_same_rows(
        roll_up_histograms(Table(spark, str(tmp_path / "histograms")).read()), rows
    )
    for row in rows:
        amounts = amounts_by_period.pop(
            (row["base_name"], row["grain"], row["period_start"])
        )
        assert row["observation_count"] == len(amounts)
        assert all(
            is_near_quantile(
                row[name] * 1e9, amounts, QUANTILE_LEVELS[name], 0.01, 0.01
            )
            for name in ("p50", "p95", "p99")
        )
        assert_quantiles_sorted(row)
    assert not amounts_by_period


def test_approx_series_cardinality(spark, fleet):
    days = select(
        fleet,
        """SELECT family_name, reported_at::DATE AS day,
            list(DISTINCT to_json((process_id, sample_name, list_sort(labels)))::TEXT) AS series
        FROM sample_rows GROUP BY ALL ORDER BY day""",
    )
    rows = audits.approx_series_cardinality(spark, fleet).collect()
    estimates = {(row.family_name, row.report_date): row for row in rows}
    seen = defaultdict(set)
    for day in days:
        seen[day["family_name"]].update(day["series"])
        row = estimates.pop((day["family_name"], day["day"]))
        assert row.day_series == pytest.approx(len(day["series"]), rel=0.05, abs=2)
        assert row.total_series == pytest.approx(
            len(seen[day["family_name"]]), rel=0.05, abs=2
        )
    assert not estimates
