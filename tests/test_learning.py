import re

import numpy as np
import pytest
from pyspark.sql.functions import expr

from metricloom.learning import failures, profiles
from metricloom.learning.rename_rules import combine_rules, learn_rename_rules
from metricloom.operators.convert import pack_readings
from metricloom.operators.decorate import rename_metrics
from metricloom.queries import audits
from metricloom.sinks.table import Table
from metricloom.sources.inputs import Inputs
from tests.comparing import assert_same_rows, collect_rows, select


def within_cluster_sum_of_squares(clusters) -> float:
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def area_under_roc(scores: np.ndarray, failed: np.ndarray) -> float:
    return (np.sign(scores[failed][:, None] - scores[~failed]).mean() + 1) / 2


def test_workload_levels(spark, fleet):
    expected = select(fleet, "SELECT * FROM workload_levels")
    inputs = Inputs(spark, fleet)
    assert_same_rows(
        profiles.workload_levels(inputs["readings"], inputs["processes"]), expected
    )


def test_profile_model_beats_quartile_baseline_and_stores_centroids(
    spark, ordinary_fleet, tmp_path
):
    inputs = Inputs(spark, ordinary_fleet)
    assignments = profiles.train_profile_model(
        inputs["readings"], inputs["processes"], str(tmp_path)
    ).toPandas()
    points = assignments[list(profiles.LEVEL_METRICS)].to_numpy()
    cluster_ids = assignments["cluster_no"].to_numpy()
    clusters = [points[cluster_ids == cluster_id] for cluster_id in range(4)]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])

    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        == cluster_ids
    ).mean() >= 0.95
    assert all(
        within_cluster_sum_of_squares(clusters)
        <= within_cluster_sum_of_squares(np.array_split(points[feature.argsort()], 4))
        for feature in points.T
    )
    stored_centroids = (
        Table(spark, str(tmp_path / "centres"))
        .read()
        .orderBy("cluster_no")
        .drop("cluster_no")
    )
    assert np.allclose(stored_centroids.collect(), centroids, atol=0.01)


def test_four_distinct_points_use_all_four_profiles(spark):
    rows = [(0.0, 0.0, 0.0)] * 500 + [
        (0.001, 0.0, 0.0),
        (1.0, 0.0, 0.0),
        (40.0, 0.0, 0.0),
    ]
    levels = spark.createDataFrame(rows, list(profiles.LEVEL_METRICS))
    assignments = profiles.assign_profiles(levels, profiles.fit_centres(levels))
    assert sorted(row.cluster_no for row in assignments.distinct().collect()) == [
        0,
        1,
        2,
        3,
    ]


def test_held_out_risks_beat_heap_usage_baseline_without_label_leakage(
    spark, ordinary_fleet, tmp_path
):
    inputs = Inputs(spark, ordinary_fleet)
    readings = inputs["readings"]
    processes = inputs["processes"]
    risks = failures.train_failure_model(readings, processes, str(tmp_path)).orderBy(
        "process_id"
    )
    ground_truth = select(
        ordinary_fleet,
        """SELECT process_id, exit_code != 0 AS failed,
            coalesce(avg(gauge.num) FILTER (suffix(metric_name, 'heap.usage') AND isfinite(gauge.num)), 0) AS heap
        FROM processes JOIN reading_rows USING (process_id) GROUP BY ALL ORDER BY process_id""",
    )
    assert risks.drop("risk").collect() == [
        (row["process_id"], row["failed"]) for row in ground_truth
    ]
    assert risks.where("risk BETWEEN 0 AND 1").count() == len(ground_truth)

    labelled = risks.where("failed IS NOT NULL").toPandas()
    scores = labelled["risk"].to_numpy()
    failed = labelled["failed"].to_numpy(bool)
    heap_usage = np.array(
        [row["heap"] for row in ground_truth if row["failed"] is not None]
    )
    assert area_under_roc(scores, failed) >= area_under_roc(heap_usage, failed)
    assert scores.mean() == pytest.approx(failed.mean(), abs=0.02)
    quality = Table(spark, str(tmp_path / "quality")).read().first()
    assert quality.area_under_roc == pytest.approx(
        area_under_roc(scores, failed), abs=0.005
    )

    model = failures.load_model(spark, str(tmp_path))
    assert failures.score(
        failures.process_features(readings, processes), model
    ).count() == len(ground_truth)

    process_filter = f"process_id = {labelled['process_id'][0]}"
    flipped = processes.withColumn(
        "exit_code", expr(f"IF({process_filter}, int(exit_code = 0), exit_code)")
    ).drop("stopped_at")
    assert failures.train_failure_model(readings, flipped, str(tmp_path)).where(
        process_filter
    ).first().risk == pytest.approx(scores[0])


def test_rules_remove_ids_and_preserve_meaningful_numbers(table):
    def build_metric_names(process_id: int) -> list[str]:
        prefix = f"{process_id // 5 + 100}-run.{process_id % 5 or 'leader'}"
        suffixes = [
            "http.200",
            "http.404",
            "http.500",
            "5xx",
            "p99",
            f"query.{process_id * 7919 + 2**31:x}.rows",
        ]
        return [f"{prefix}.{suffix}" for suffix in suffixes]

    readings = table(
        "readings",
        *(
            {
                "process_id": process_id,
                "metric_name": name,
                "kind": "counter",
                "metric_count": 1,
            }
            for process_id in range(30)
            for name in build_metric_names(process_id)
        ),
    )
    rules = learn_rename_rules(readings).collect()
    assert sorted((rule.id_kinds, rule.process_count) for rule in rules) == [
        ("query", 30),
        ("run,executor", 6),
        ("run,executor", 24),
    ]
    assert sorted(rule.names_after_all_rules for rule in rules) == [1, 6, 6]
    assert {rule.colliding_metrics for rule in rules} == {0}
    renamed = rename_metrics(
        pack_readings(readings), combine_rules(rule.pattern for rule in rules)
    )
    names = {row.family_name for row in renamed.collect()}
    assert names == {"http_200", "http_404", "http_500", "5xx", "p99", "query_rows"}


def test_learned_rules_generalize_to_unseen_names(spark, data_root):
    rules = collect_rows(audits.learn_rename_rules(spark, str(data_root / "sf0.01")))
    unseen = Inputs(spark, str(data_root / "sf0.1"))["readings"].dropDuplicates(
        ["metric_name"]
    )
    renamed = rename_metrics(
        pack_readings(unseen), combine_rules(rule["pattern"] for rule in rules)
    )
    names = [row.family_name for row in renamed.collect()]
    assert not [name for name in names if re.search("app_[0-9]|q[0-9a-f]{8}", name)]
    assert {
        "heap_usage",
        "5xx_replies",
        "stream_input_rate",
        "jdbc_driver_queue_depth",
    } <= set(names)
    assert len(set(names)) < len(names) / 100
