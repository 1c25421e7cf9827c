"""Tests for label specs, process identities, group keys and per-process settings."""

import random

from pyspark.sql.functions import col, count, count_if, lit, regexp_replace

from metricloom.functions.labels import labels_text
from metricloom.functions.patterns import (
    is_valid_rewrite,
    java_replacement,
    linear_pattern,
)
from metricloom.operators import identity
from metricloom.operators.settings import resolve_settings


def test_label_specs(table):
    expected = {
        "a=1,b=22": [("a", "1"), ("b", "22")],
        "a=1, b=2": [("a", "1"), ("_b", "2")],
        "a = 1 ": [("a_", "1 ")],
        "a=b=c": [("a_b", "c")],
        "a=": [("a", "")],
        "a=1,,": [("a", "1")],
        "x=1,y=2,x=3": [("y", "2"), ("x", "3")],
        "a.b=1,a-b=2,9🚀=3": [("a_b", "2"), ("__", "3")],
        ",,": [],
        None: "unset",
        **dict.fromkeys(
            ["", "a", "=1", ",a=1", "a=1,,b=2", "a=1, ", "a=1\n"], "invalid"
        ),
    }
    parsed = identity.parse_specs(
        table("processes", *({"labels_spec": spec} for spec in expected))
    )
    rows = parsed.filter("spec_kind = 'labels'").collect()
    assert {
        row.spec: row.entries if row.status == "ok" else row.status for row in rows
    } == expected


def test_jobs_and_group_keys(table):
    base = {
        "job_namespace": "nightly",
        "app_id": "app-7",
        "app_name": "etl",
        "host": "h1",
        "executor_id": "2",
        "labels_spec": "a=1,b=22",
        "group_key_spec": "site=n,tier=b",
    }
    default_key = {"group_key_spec": None}
    cases = [
        ({"executor_id": "driver"}, "nightly", "role=driver,site=n,tier=b"),
        ({}, "nightly", "role=executor,number=2,site=n,tier=b"),
        ({"executor_id": None}, "nightly", "role=unknown"),
        ({"executor_id": None, "job_namespace": None}, "unknown", "role=unknown"),
        (
            default_key,
            "nightly",
            "role=executor,app_name=etl,instance=app-7,number=2,a=1,b=22",
        ),
        (
            default_key | {"executor_id": "<driver>", "job_namespace": None},
            "app-7",
            "role=driver,app_name=etl,instance=app-7,a=1,b=22",
        ),
        (
            default_key | {"labels_spec": "role=x", "app_name": None},
            "nightly",
            "app_name=,instance=app-7,number=2,role=x",
        ),
        ({"group_key_spec": ","}, "nightly", "role=executor,number=2"),
        (
            {"job_namespace": "${spark.app.name}.${zone}", "app_id": None},
            "etl.${zone}",
            "role=unknown",
        ),
    ]
    processes = table(
        "processes",
        *(
            base | overrides | {"process_id": n}
            for n, (overrides, _, _) in enumerate(cases)
        ),
    )
    routes = (
        identity.routes(processes)
        .orderBy("process_id")
        .select("job", labels_text("group_key"))
    )
    assert routes.collect() == [(job, key) for _, job, key in cases]

    host_routes = identity.routes(processes, host_instance=True).filter(
        "process_id = 4"
    )
    assert ("instance", "h1") in host_routes.first().group_key


def collect_resolved_settings(table, *property_sets: dict) -> list:
    processes = table(
        "processes", *({"process_id": n} for n in range(len(property_sets)))
    )
    property_rows = [
        {"process_id": n, "line_no": line_no, "prop_key": key, "prop_value": value}
        for n, properties in enumerate(property_sets)
        for line_no, (key, value) in enumerate(properties.items())
    ]
    return (
        resolve_settings(processes, table("sink_properties", *property_rows))
        .orderBy("process_id")
        .collect()
    )


def test_rename_settings_are_validated_against_java_regex_syntax(table):
    cases = {
        ("a++(?>b)(c)", "$1"): True,
        (r"\p{javaLowerCase}", "$0"): True,
        ("(?<id>a)", "${id}"): True,
        ("(a)" * 12, "${12}"): True,
        ("(a)", "$12"): True,
        ("a", r"\$1"): True,
        ("(?P<id>a)", "x"): False,
        ("(?<id>a)", "${other}"): False,
        ("(a)", "${12}"): False,
        ("(a)", "${99999999999999999999}"): False,
        (r"(?:a)[(]\(\Q(", "$1"): False,
        ("(?x)(a) # (b)", "$2"): False,
        ("a)(b", "x"): False,
        ("a{", "x"): False,
        **{
            ("(a)", replacement): False
            for replacement in ("$", "$x", "${1", "end\\", "", None)
        },
    }
    rules = (
        {"metrics-name-capture-regex": regex, "metrics-name-replacement": text}
        for regex, text in cases
    )
    errors = [row.error for row in collect_resolved_settings(table, *rules)]
    assert dict(zip(cases, errors, strict=True)) == {
        rule: None if ok else "bad_rename" for rule, ok in cases.items()
    }


def test_fuzzed_rules_do_not_raise_during_validation_or_once_accepted(spark):
    rng = random.Random(0)
    pattern_parts = [
        *"(())[]{}|*+?^$\\#,a1 \n",
        ".*",
        "(a)",
        "(?x)",
        "(?<n>",
        "(?:",
        r"\Q",
        r"\E",
        r"\c",
        "{1}",
    ]
    replacement_parts = [*"${}\\012n", "$1", "${1}", "${n}"]
    rules = spark.createDataFrame(
        [
            (
                "".join(rng.choices(pattern_parts, k=n % 7)),
                "".join(rng.choices(replacement_parts, k=n % 4 + 1)),
            )
            for n in range(60_000)
        ],
        "pattern STRING, replacement STRING",
    )
    valid_rules = rules.withColumn(
        "valid", is_valid_rewrite("pattern", "replacement")
    ).filter("valid")
    unanchored, anchored = (
        regexp_replace(lit("aa1 #\na,{"), pattern, java_replacement("replacement"))
        for pattern in (col("pattern"), linear_pattern("pattern"))
    )
    total, mismatch_count = valid_rules.select(
        count(unanchored), count_if(unanchored != anchored)
    ).first()
    assert total > 3_000 and mismatch_count == 0


def test_invalid_config_reports_first_error_and_nulls_all_settings(table):
    defaults, rounded, max_period, invalid = collect_resolved_settings(
        table,
        {"Period": "x"},
        {"period": "2999", "unit": "MilliSeconds", "pushgateway-address": "[::1]:80"},
        {"period": "2147483647", "unit": "days"},
        {"enable-jmx-collector": "yes", "pushgateway-address": "a b"},
    )
    assert defaults[1:] == (
        None,
        10,
        "http://127.0.0.1:9091",
        True,
        False,
        False,
        False,
        None,
        None,
    )
    assert (rounded.period_seconds, rounded.gateway_url) == (2, "http://[::1]:80")
    assert max_period.period_seconds == 2147483647 * 86_400
    assert set(invalid[1:]) == {"bad_switch", None}
