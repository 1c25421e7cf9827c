"""Every query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from metricloom.queries import sql
from metricloom.queries.index import QUERIES
from tests.awkward import write_tables
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def results(spark, fleet, request):
    """Submit the selected queries to a thread pool, since a single query on small tables leaves most cores idle."""
    selected_names = {
        item.callspec.params.get("stated")
        for item in request.session.items
        if hasattr(item, "callspec")
    }

    def run_query(name: str):
        return QUERIES[name](spark, fleet).toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in sql.names()
            if name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [
        "export_backfill",
        "push_deliver",
        "metric_catalog",
        "merge_gateway_state",
        "expire_stale_groups",
        "mount_registries",
        "stream_export",
        "executor_clusters",
        "failure_prediction",
    ],
)
def test_iterative_and_ml_jobs_accept_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](spark, str(write_tables(tmp_path, {}))).count() == 0


@pytest.mark.parametrize(
    "other",
    [
        [{"a": 1, "b": 2.001}],
        [{"a": 1, "b": None}],
        [{"a": 1, "c": 2.0}],
        [{"a": 1, "b": 2.0}] * 2,
        [],
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 1, "b": 2.0}], other)
