"""Test that exports too large for broadcast joins return the same rows and shuffle only unconverted rows and requests."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from metricloom.operators import reports
from metricloom.operators.export import export_samples
from metricloom.plans.fleet import ConfiguredFleet
from metricloom.queries import sql
from metricloom.queries.index import QUERIES
from metricloom.sinks.table import Table
from metricloom.sources.inputs import Inputs
from metricloom.streaming.job import StreamJob

# Number of input-row shuffles allowed per output of each query.
EXPECTED_SHUFFLE_COUNTS = {
    "stream_export_registered": 1,
    "stream_export_all": 1,
    "export_registered": 3,
    "stream_export_configured": 1,
    "stream_export": 1,
    "push_deliver": 3,
    "exposition_lint": 3,
    "import_push_requests": 3,
    "push_configured": 2,
    "export_backfill": 3,
    "export_configured": 2,
}
INPUT_COLUMNS = {"readings", "metric_name", "attr_path", "sample_name"}
CONVERTED_COLUMNS = {"built_in", "labels", "route", "line", "row_key"}


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle in the physical plan, excluding cached subplans."""
    plan = df.select("*")._jdf.queryExecution().executedPlan()
    nodes = [plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    shuffles = []
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
    return shuffles


@pytest.fixture(scope="module")
def large_runs(spark, awkward_fleet, request):
    """Run each selected query as if its input were large, returning futures of its rows and per-output shuffles."""
    selected = {
        item.callspec.params.get("export")
        for item in request.session.items
        if hasattr(item, "callspec")
    }
    shuffles_by_session = defaultdict(list)
    original_write = Table._write
    original_reusable = StreamJob.reusable

    def record_shuffles(method):
        def wrapper(instance, df, *args, **kwargs):
            shuffles_by_session[instance.spark].append(get_shuffle_columns(df))
            return method(instance, df, *args, **kwargs)

        return wrapper

    def run_query(name: str):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.shuffle.partitions", "2")
        df = QUERIES[name](session, awkward_fleet)
        return df.toArrow(), [*shuffles_by_session[session], get_shuffle_columns(df)]

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(
            reports,
            "ROWS_PER_TASK",
            spark.read.parquet(f"{awkward_fleet}/readings.parquet").count() // 3,
        )
        patch.setattr(Table, "_write", record_shuffles(original_write))
        patch.setattr(StreamJob, "reusable", record_shuffles(original_reusable))
        return {
            name: pool.submit(run_query, name)
            for name in EXPECTED_SHUFFLE_COUNTS
            if name in selected
        }


def test_report_with_null_snapshot_id_keeps_its_route(table, monkeypatch):
    monkeypatch.setattr(reports, "ROWS_PER_TASK", 1)
    reading = {
        "process_id": 1,
        "kind": "counter",
        "metric_name": "a",
        "metric_count": 1,
    }
    readings = table("readings", reading, reading | {"snapshot_id": 1})
    samples = export_samples(
        {"readings": readings},
        table("processes", {"process_id": 1, "job_namespace": "j"}),
    )
    assert set(samples.select("snapshot_id", "job").collect()) == {
        (None, "j"),
        (1, "j"),
    }


def test_configured_export_partition_size_stays_bounded_as_input_grows(
    spark, ordinary_fleet, tmp_path, monkeypatch
):
    monkeypatch.setattr(reports, "ROWS_PER_TASK", 2_000)
    inputs = Inputs(spark, ordinary_fleet)
    fleet = ConfiguredFleet(
        inputs["processes"], inputs["sink_properties"], str(tmp_path)
    )
    for predicate in ("snapshot_id % 3 = 0", "true"):
        samples = fleet.export(
            inputs["readings"].filter(predicate),
            inputs["jmx_attributes"].filter(predicate),
        )
        assert (
            max(
                count
                for _, count in samples.groupBy(spark_partition_id()).count().collect()
            )
            < 4_000
        )
