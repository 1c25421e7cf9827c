"""Tests for sample conversion, decoration, filtering and deduplication on small inputs."""

from itertools import product

import pytest
from pyspark.sql.functions import col, lit, regexp_replace

from metricloom.functions.patterns import linear_pattern
from metricloom.operators import decorate, export, families, filters, identity
from metricloom.operators.accumulate import accumulate_readings, as_readings
from metricloom.operators.convert import convert_readings
from metricloom.operators.registries import mount_registries
from metricloom.options import ExportOptions, RenameRule
from tests.awkward import START


@pytest.fixture
def accumulated(table):
    """Return accumulated readings for a counter and a histogram with one update each."""
    update = {"process_id": 1, "ts": START}
    return accumulate_readings(
        table(
            "updates",
            update
            | {"seq": 1, "metric_name": "jobs-run1", "kind": "counter", "amount": 1},
            update
            | {"seq": 2, "metric_name": "job-size2", "kind": "histogram", "amount": 2},
        )
    )


def sample(**overrides) -> dict:
    key = {
        "process_id": 1,
        "snapshot_id": 1,
        "collector_seq": 2,
        "origin": "o",
        "sample_seq": 0,
    }
    return (
        key
        | {
            "family_name": "f",
            "family_type": "GAUGE",
            "sample_name": "f",
            "sample_value": 1.0,
        }
        | overrides
    )


def test_counter_yields_one_renamed_sample_and_histogram_yields_seven(
    accumulated, table
):
    options = ExportOptions(rename=RenameRule(r"(\d+)", "__$1__"))
    routes = identity.routes(
        table("processes", {"process_id": 1, "labels_spec": "z=1,a=2"})
    )
    series = export.resolve_published_series(
        export.build_candidate_series(accumulated, options), routes
    )
    rows = series.orderBy("family_type", "sample_seq").collect()

    extra_labels = [("z", "1"), ("a", "2")]
    assert [
        (row.family_type, row.sample_name, row.sample_labels, row.sample_value)
        for row in rows
    ] == [
        ("GAUGE", "jobs_run__1__", extra_labels, 1.0),
        *(
            ("SUMMARY", "job_size__2__", [("quantile", quantile), *extra_labels], 2.0)
            for quantile in ("0.5", "0.75", "0.95", "0.98", "0.99", "0.999")
        ),
        ("SUMMARY", "job_size__2___count", extra_labels, 1.0),
    ]
    assert {row.help for row in rows} == {"Generated from Dropwizard metric import"}


def test_current_timestamp_is_evaluated_once_per_collection(accumulated):
    samples = convert_readings(as_readings(accumulated)).repartition(4)
    first, second = (
        [row.timestamp_ms for row in decorate.set_timestamp(samples).collect()]
        for _ in range(2)
    )
    assert len(first) == 8 and len(set(first)) == len(set(second)) == 1
    assert first[0] < second[0]


def test_renaming_and_timestamps_are_disabled_by_default(table):
    reading = {
        "process_id": 1,
        "snapshot_id": 1,
        "reported_at": START,
        "kind": "meter",
        "metric_count": 3,
    }
    samples = export.build_labelled_registry_samples(
        table("readings", reading | {"metric_name": "a.driver.b"}), table("processes")
    )
    assert samples.select("family_name", "sample_name", "timestamp_ms").collect() == [
        ("a_driver_b", "a_driver_b_total", None)
    ]


@pytest.mark.parametrize(
    ("replacement", "expected"),
    [
        ("<$1>", "a<1>b<22>"),
        ("<${1}>", "a<1>b<22>"),
        ("${1}0", "a10b220"),
        (r"\${1}", "a${1}b${1}"),
        ("${n}", "a1b22"),
    ],
)
def test_capture_group_reference_syntax(table, replacement, expected):
    rule = RenameRule("(?<n>[0-9]+)" + "()" * 10, replacement)
    assert (
        decorate.rename_metrics(table("samples", sample(sample_name="a1b22")), rule)
        .first()
        .sample_name
        == expected
    )


def test_rewrites_use_original_values_and_can_be_chained(table):
    def swap_names(df):
        return decorate.rewrite_samples(
            df, family_name=col("sample_name"), sample_name=col("family_name")
        )

    samples = table("samples", sample(sample_name="s"))
    assert swap_names(samples).select("family_name", "sample_name").first() == (
        "s",
        "f",
    )
    assert (
        swap_names(swap_names(samples)).collect()
        == decorate.rewrite_samples(samples).collect()
        == samples.collect()
    )
    labelled_twice = decorate.append_labels(
        decorate.append_labels(samples, {"a": "1"}), {"a": "2"}
    )
    assert labelled_twice.first().sample_labels == [("a", "1"), ("a", "2")]


def test_colliding_nested_registry_names_deduplicate_to_one_family(table):
    entry = {"process_id": 1}
    entries = table(
        "registry_entries",
        entry | {"entry_id": 1, "entry_name": "db_", "kind": "registry"},
        entry | {"entry_id": 2, "entry_name": "db.", "kind": "registry"},
        entry
        | {
            "entry_id": 3,
            "parent_id": 1,
            "entry_name": "calls",
            "kind": "counter",
            "metric_count": 50,
        },
        entry
        | {
            "entry_id": 4,
            "parent_id": 2,
            "entry_name": "calls",
            "kind": "counter",
            "metric_count": 90,
        },
    )
    resolved = mount_registries(entries).selectExpr(
        "process_id", "full_name AS metric_name", "kind", "metric_count"
    )
    readings = (
        table("readings")
        .unionByName(resolved, allowMissingColumns=True)
        .fillna({"snapshot_id": 1})
    )
    samples = export.export_samples({"readings": readings}, table("processes"))
    assert samples.select("family_name", "family_type", "sample_value").collect() == [
        ("db__calls", "GAUGE", 50.0)
    ]


def test_empty_name_filter_matches_all_names(table):
    samples = table("samples", sample(), sample(origin="p", sample_name="other"))
    assert [row.origin for row in families.select_names(samples, set()).collect()] == [
        "p"
    ]
    assert [row.origin for row in families.select_names(samples, {"f"}).collect()] == [
        "o"
    ]


def test_custom_filter_receives_options_and_applies_only_when_class_is_set(table):
    readings = table(
        "readings",
        {"process_id": 1, "metric_name": "m"},
        {"process_id": 2, "metric_name": "m"},
    )
    properties = table(
        "sink_properties",
        {
            "process_id": 1,
            "line_no": 1,
            "prop_key": "metrics-filter-class",
            "prop_value": "any",
        },
        {
            "process_id": 1,
            "line_no": 2,
            "prop_key": "metrics-filter-key",
            "prop_value": "value",
        },
        {
            "process_id": 2,
            "line_no": 1,
            "prop_key": "metrics-filter-key",
            "prop_value": "value",
        },
    )

    def run_filter(matches: bool) -> dict:
        rows = filters.custom_filter(
            readings, properties, lambda options: lit(matches)
        ).collect()
        return {row.process_id: row.filter_options for row in rows}

    assert run_filter(True) == {1: {"key": "value"}, 2: None}
    assert run_filter(False) == {2: None}
    assert filters.filter_metrics(readings).count() == 2


def test_pattern_anchoring_preserves_replacement_results(spark):
    anchorable = {"(.*a)(.+)", ".*", ".+?", ".*+", "((.+)b)", r".*\b"}
    patterns = [
        *anchorable,
        ".*?",
        ".*?a",
        "(.*a)?b",
        "(.*a)*b",
        "(.*a){0}b",
        ".*a|b",
        r"(.*)a\1",
        r".*\Q\E?",
        "a.*",
    ]
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("ab\n", repeat=length)
    ]
    cases = spark.createDataFrame(
        list(product(patterns, texts)), "pattern STRING, text STRING"
    )
    unanchored, anchored = (
        regexp_replace("text", regex, "<$0>")
        for regex in (col("pattern"), linear_pattern("pattern"))
    )
    assert cases.filter(unanchored != anchored).collect() == []
    changed = cases.filter(linear_pattern("pattern") != col("pattern"))
    assert {row.pattern for row in changed.collect()} == anchorable
