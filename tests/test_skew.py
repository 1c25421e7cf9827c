"""Skew-aware operators match their standard equivalents, and query plans have the structure needed to scale."""

import re
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from metricloom.operators import ordered, quantiles, skew
from metricloom.plans.export import build_export_samples
from metricloom.queries import sql
from metricloom.queries.common import FULL_EXPORT
from metricloom.queries.index import QUERIES
from metricloom.sources.inputs import Inputs
from tests.comparing import assert_same_rows, collect_rows, run_sql


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third of them with key 0. Some keys and many values are null."""
    return spark.range(30_000, numPartitions=6).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, nullif(id % 101, 7)) AS key",
        "IF(id div 700 % 3 = 0, NULL, hash(id) % 500) AS value",
    )


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_sliced_window_measures_match_native_windows(skewed):
    ordered_window = Window.partitionBy("key").orderBy("id")
    key_window = Window.partitionBy("key")
    expected_df = skewed.withColumns(
        {
            "so_far": F.sum("value").over(ordered_window),
            "total": F.sum("value").over(key_window),
            "most": F.max("value").over(key_window),
            "before": expr(
                "lag(value) IGNORE NULLS OVER (PARTITION BY key ORDER BY id)"
            ),
            "after": expr(
                "lead(value) IGNORE NULLS OVER (PARTITION BY key ORDER BY id)"
            ),
        }
    )
    actual_df = ordered.with_window_measures(
        skewed,
        ["key"],
        ["id"],
        expr("id div 250"),
        so_far=ordered.running_sum("value"),
        total=ordered.overall_sum("value"),
        most=ordered.overall_max("value"),
        before=ordered.previous_non_null("value"),
        after=ordered.next_non_null("value"),
    )
    assert_same_rows(actual_df, expected_df)


def test_detects_hot_keys_and_treats_all_keys_as_hot_above_limit(skewed, monkeypatch):
    assert skew.build_hot_key_predicate(skewed, ["key"]) is None
    assert skewed.filter(
        skew.build_hot_key_predicate(skewed, ["key"], more_than=1_000)
    ).select("key").distinct().collect() == [(0,)]
    monkeypatch.setattr(skew, "LISTED_KEYS", 0)
    assert (
        skewed.filter(
            skew.build_hot_key_predicate(skewed, ["key"], more_than=1_000)
        ).count()
        == 30_000
    )


def test_sliced_quantiles_are_exact_beyond_double_precision(spark):
    df = spark.range(2**62, 2**62 + 100_000).selectExpr("0 AS key", "id")
    levels = [Fraction(1, 2), Fraction(999, 1000)]
    [row] = quantiles.exact_quantiles(
        df, ["key"], "id", levels, hot=lit(True)
    ).collect()
    assert row.quantiles == [2**62 + 49_999, 2**62 + 99_899]


@pytest.mark.parametrize(
    "name",
    [
        "accumulate_readings",
        "decayed_quantiles",
        "gauge_anomalies",
        "straggler_executors",
    ],
)
def test_results_are_independent_of_hot_key_threshold(
    spark, awkward_fleet, monkeypatch, name
):
    baseline_rows = collect_rows(QUERIES[name](spark, awkward_fleet))
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 9)
    monkeypatch.setattr(quantiles, "VALUES_PER_SLICE", 2)
    assert_same_rows(QUERIES[name](spark, awkward_fleet), baseline_rows)


def test_stream_joins_table_too_large_to_broadcast(spark, awkward_fleet, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    totals_df = QUERIES["stream_window_totals"](spark, awkward_fleet)
    assert_same_rows(
        totals_df, run_sql(awkward_fleet, sql.load_statement("stream_window_totals"))
    )


def test_lookup_between_aggregations_on_join_key_uses_skew_join(spark, plan_of):
    session = spark.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }.items():
        session.conf.set(name, value)
    df = session.range(60_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 0, id % 997) AS key", "md5(string(id)) AS text"
    )
    joined_df = (
        skew.lookup(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("text"), F.sum("count"))
    )
    assert len(joined_df.collect()) == 997
    assert "skew=true" in plan_of(joined_df)


def test_export_scans_each_table_once_and_stays_in_jvm(spark, ordinary_fleet, plan_of):
    plan = plan_of(build_export_samples(Inputs(spark, ordinary_fleet), FULL_EXPORT))
    assert plan.count("ReadSchema") == 4
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 3
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, ordinary_fleet, plan_of
):
    plan = plan_of(QUERIES["heap_trend_forecast"](spark, ordinary_fleet))
    assert (
        "EqualTo(kind,gauge)" in plan
        and "StringEndsWith(metric_name,heap.usage)" in plan
    )
    assert "gauge:struct<num:double>" in plan and "quantiles" not in plan


def test_lookup_matches_join_keys_of_different_types(spark):
    df = spark.sql("VALUES (1), (2) AS t(key)")
    lookup_df = spark.sql("VALUES (1L, 'one') AS t(key, name)")
    assert sorted(skew.lookup(df, lookup_df, ["key"], "left").collect()) == [
        (1, "one"),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("name", "narrowing", "ranking"),
    [
        ("sample_value", "Join LeftSemi", "min_by"),
        ("filter_jmx_objects", "MemoryPool", "Window"),
        ("export_jmx", "RLIKE(object_name", "Window"),
    ],
)
def test_rows_are_filtered_before_ranking(
    spark, ordinary_fleet, capsys, name, narrowing, ranking
):
    QUERIES[name](spark, ordinary_fleet).explain("cost")
    logical_plan = capsys.readouterr().out.partition("== Physical Plan ==")[0]
    assert logical_plan.rindex(ranking) < logical_plan.index(narrowing)
