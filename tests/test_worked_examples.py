"""Small test cases with hand-computed expected results."""

from datetime import timedelta

import pytest

from metricloom.analytics.deployment import peak_load, settings_drift
from metricloom.operators.accounting import classify_row_outcomes
from metricloom.operators.collectors import drop_collectors
from metricloom.operators.export import collect_samples
from metricloom.operators.families import (
    find_duplicate_families,
    nest_families,
    lookup_sample_values,
)
from metricloom.operators.filters import custom_filter, filter_metrics, standard_filter
from metricloom.operators.pushes import get_current_families, explode_family_samples
from metricloom.operators.settings import resolve_settings
from metricloom.options import ExportOptions
from tests.awkward import START

REPORT_KEY = {"process_id": 1, "snapshot_id": 1}


def sample(collector_seq: int, origin: str, sample_seq: int = 0, **overrides) -> dict:
    key_fields = {
        "collector_seq": collector_seq,
        "origin": origin,
        "sample_seq": sample_seq,
    }
    defaults = {
        "family_name": "f",
        "family_type": "GAUGE",
        "sample_name": "f",
        "sample_value": 1.0,
    }
    return REPORT_KEY | key_fields | defaults | overrides


@pytest.fixture
def fleet_with(table):
    """Return a factory that builds processes and settings from a property key and per-process (fields, value) pairs."""

    def build(key: str, *process_specs: tuple[dict, str]):
        processes = table(
            "processes",
            *(
                {"process_id": n, **fields}
                for n, (fields, _) in enumerate(process_specs)
            )
        )
        property_rows = (
            (n, 1, key, value) for n, (_, value) in enumerate(process_specs)
        )
        return processes, resolve_settings(
            processes, table("sink_properties", *property_rows)
        )

    return build


def test_push_upserts_families_within_its_group(table):
    def make_push(
        push_id: int, minute: int, group_key: list, status: int, **values: float
    ) -> dict:
        families = [
            (name, "GAUGE", "", [(name, [], value, None)])
            for name, value in values.items()
        ]
        metadata = {
            "push_id": push_id,
            "pushed_at": START + timedelta(minutes=minute),
            "http_status": status,
        }
        return metadata | {"job": "j", "group_key": group_key, "families": families}

    group_key = [("x", "1"), ("y", "2")]
    pushes = table(
        "pushes",
        make_push(1, 1, group_key, 200, a=1.0, b=1.0),
        make_push(2, 3, group_key[::-1], 202, a=3.0),
        make_push(3, 2, group_key, 200, a=2.0),
        make_push(4, 4, group_key, 500, b=4.0),
        make_push(5, 5, group_key[:1], 200, a=5.0),
    )
    current_samples = explode_family_samples(get_current_families(pushes)).select(
        "family_name", "sample_value"
    )
    assert sorted(current_samples.collect()) == [("a", 3.0), ("a", 5.0), ("b", 1.0)]


def test_lookup_returns_first_match_and_is_sensitive_to_label_order(table):
    labels = [("a", "1"), ("b", "2")]
    samples = [
        sample(3, "x", sample_value=3.0),
        sample(2, "y", sample_value=2.0),
        sample(4, "z", sample_labels=labels),
    ]
    probe_overrides = [
        {},
        {"sample_labels": labels},
        {"sample_labels": labels[::-1]},
        {"snapshot_id": 2},
        {"sample_name": None},
    ]
    probes = table(
        "probes",
        *(
            REPORT_KEY | {"probe_id": n, "sample_name": "f"} | fields
            for n, fields in enumerate(probe_overrides)
        )
    )
    assert sorted(
        lookup_sample_values(probes, table("samples", *samples)).collect()
    ) == [
        (0, True, 2, 2.0),
        (1, True, 4, 1.0),
        (2, False, None, None),
        (3, False, None, None),
        (4, False, None, None),
    ]


def test_removed_collector_is_dropped_until_reregistered(table):
    event_specs = [
        (2, "unregister", 2),
        (3, "register", 2),
        (4, "clear", None),
        (5, "register", 3),
    ]
    events = table(
        "collector_events",
        *(
            (snapshot, 1, snapshot, kind, collector, None)
            for snapshot, kind, collector in event_specs
        )
    )
    samples = table(
        "samples",
        *(
            sample(collector, "x", snapshot_id=snapshot)
            for collector in (2, 3)
            for snapshot in range(1, 6)
        )
    )
    remaining_samples = drop_collectors(samples, events).select(
        "collector_seq", "snapshot_id"
    )
    assert sorted(remaining_samples.collect()) == [
        (2, 1),
        (2, 3),
        (3, 1),
        (3, 2),
        (3, 3),
        (3, 5),
    ]


def test_duplicate_families_require_same_name_type_and_report(table):
    duplicate_rows = [
        sample(2, "z"),
        sample(2, "z"),
        sample(2, "z", 1),
        sample(3, "a"),
        sample(3, "b"),
    ]
    unique_rows = [sample(4, "c", family_type="COUNTER"), sample(5, "d", snapshot_id=2)]
    assert find_duplicate_families(
        table("samples", *duplicate_rows, *unique_rows)
    ).collect() == [(1, 1, "f", "GAUGE", 3, 3, "b", 3)]


def test_nest_families_orders_samples_and_keeps_first_help_text(table):
    rows = [
        sample(2, "x", 7, help="late", sample_value=7.0),
        *[sample(2, "x", 3, help="early")] * 2,
        sample(3, "x"),
    ]
    nested_families = nest_families(table("samples", *rows)).orderBy("collector_seq")
    families = nested_families.select("help", "sample_count", "family_samples.value")
    assert families.collect() == [("early", 2, [1.0, 7.0]), (None, 1, [1.0])]


@pytest.fixture
def three_sources(table):
    counter = REPORT_KEY | {
        "metric_name": "d.t.a",
        "kind": "counter",
        "metric_count": 5,
    }
    attribute = REPORT_KEY | {
        "attr_seq": 1,
        "object_name": "d:type=t",
        "attr_name": "a",
        "gauge": {"num": 6.0},
    }
    return {
        "readings": table(
            "readings", counter, counter, counter | {"metric_name": "s", "kind": "set"}
        ),
        "jmx_attributes": table(
            "jmx_attributes", attribute, attribute | {"attr_seq": 2, "gauge": None}
        ),
        "samples": table(
            "samples", sample(2, "own", family_name="d_t_a", sample_value=7.0)
        ),
    }


def test_collect_samples_unions_collectors_without_overwriting(three_sources):
    samples = collect_samples(three_sources).select(
        "collector_seq", "family_name", "family_type", "sample_value"
    )
    expected = [
        (0, "d_t_a", "GAUGE", 5.0),
        (1, "d_t_a", "UNKNOWN", 6.0),
        (2, "d_t_a", "GAUGE", 7.0),
    ]
    assert sorted(samples.collect()) == expected


def test_every_input_row_has_exactly_one_outcome(table, three_sources):
    outcomes = classify_row_outcomes(
        three_sources, three_sources, table("processes"), ExportOptions(jmx=True)
    )
    assert sorted(
        outcomes.select("source", "fate", "row_count", "sample_count").collect()
    ) == [
        ("jmx_attributes", "exported", 1, 1),
        ("jmx_attributes", "no_value", 1, 0),
        ("readings", "displaced", 1, 1),
        ("readings", "repeat", 1, 0),
        ("readings", "unknown_kind", 1, 0),
        ("samples", "exported", 1, 1),
    ]


def test_peak_load_sums_rates_below_one_push_per_day(fleet_with):
    senders = [
        ({"started_at": START + timedelta(hours=hour)}, "172800") for hour in range(3)
    ]
    peak = peak_load(*fleet_with("period", *senders))
    assert peak.selectExpr(
        "unix_seconds(peak_at)", "sender_count", "pushes_per_day"
    ).collect() == [(START.timestamp() + 7200, 3, 1.5)]


def test_settings_drift_requires_majority_value(fleet_with):
    periods = {
        "tied": ["5", "9"],
        "split": ["5", "5", "7", "9"],
        "clear": ["9", "9", "5"],
    }
    drift = settings_drift(
        *fleet_with(
            "period",
            *(({"app_id": app}, period) for app in periods for period in periods[app])
        )
    )
    assert drift.collect() == [(8, "clear", "period_seconds", "5", "9", 2)]


def test_resolve_settings_flags_invalid_addresses(fleet_with):
    expected_errors = dict.fromkeys(
        ["[1.2]:9091", "[:]", "gate..invalid:9091", "x" * 64], "bad_address"
    )
    expected_errors |= dict.fromkeys(
        ["[::1]:9091", "[::ffff:192.0.2.1]", "gate.invalid.:1"]
    )
    _, settings = fleet_with(
        "pushgateway-address", *(({}, address) for address in expected_errors)
    )
    assert [row.error for row in settings.orderBy("process_id").collect()] == list(
        expected_errors.values()
    )


@pytest.mark.parametrize(
    "pattern", [r"\Qa.b", r"\Qa.\Eb", r"(?x) a \. b # the rest is a comment", r"a[.#]b"]
)
def test_filter_regex_allows_unterminated_quote_or_trailing_comment(table, pattern):
    readings = table(
        "readings",
        *({"process_id": 1, "metric_name": name} for name in ("a.b", "axb", "a.b.c"))
    )
    entries = [("metrics-filter-class", "any"), ("metrics-filter-regex", pattern)]
    properties = table(
        "sink_properties",
        *((1, line_no, *entry) for line_no, entry in enumerate(entries))
    )
    for filtered_readings in (
        filter_metrics(readings, pattern),
        custom_filter(readings, properties, standard_filter),
    ):
        assert filtered_readings.select("metric_name").collect() == [("a.b",)]
