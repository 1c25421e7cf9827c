"""Group key trade-offs: high group cardinality versus collisions where processes overwrite each other's metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, posexplode, sort_array, struct

from metricloom.functions.labels import no_labels
from metricloom.model import LABELS_TYPE
from metricloom.operators.identity import group_key, with_labels
from metricloom.operators.ordered import running_sum, with_window_measures, time_slices
from metricloom.operators.skew import lookup
from metricloom.session import materialize


def group_key_overlaps(processes: DataFrame) -> DataFrame:
    """Find processes that run concurrently with the same job and group key, and count the overlaps for each.

    To avoid a pairwise self-join, overlaps are counted as the runs that started before this one stopped, minus
    those that had stopped by the time it started. Both are running counts per job and group key.
    """
    runs = materialize(
        with_labels(processes)
        .filter("exports AND coalesce(stopped_at > started_at, true)")
        .select(
            "process_id",
            "job",
            group_key().alias("group_key"),
            "started_at",
            "stopped_at",
        )
    )
    events = runs.selectExpr(
        "process_id",
        "job",
        "group_key",
        "sort_array(group_key) AS destination",
        "stack(2, true, false, started_at, false, stopped_at IS NULL, coalesce(stopped_at, started_at))"
        " AS (is_start, never, instant)",
    )
    partition_cols = ["job", "destination"]
    order_cols = ["never", "instant"]
    timeline = with_window_measures(
        events.groupBy(*partition_cols, *order_cols).agg(
            expr("count_if(is_start) AS starts"),
            expr("count_if(NOT is_start) AS stops"),
        ),
        partition_cols,
        order_cols,
        struct("never", time_slices("instant")),
        started=running_sum("starts"),
        stopped=running_sum("stops"),
    )
    return (
        lookup(events, timeline, [*partition_cols, *order_cols])
        .groupBy("process_id", "job", "group_key")
        .agg(
            expr("sum(IF(is_start, -stopped, started - starts)) - 1 AS rival_count"),
            expr("sum(IF(is_start, started - stopped, 0)) - 1 AS rivals_at_start"),
        )
        .filter("rival_count > 0")
    )


def group_key_savings(processes: DataFrame) -> DataFrame:
    """Count the gateway groups that each group key strategy would create per application."""
    null_labels = lit(None).cast(LABELS_TYPE)
    strategies = {
        "configured_groups": group_key(),
        "default_groups": group_key(key_labels=null_labels),
        "host_groups": group_key("host_instance", null_labels),
        "minimal_groups": group_key(key_labels=no_labels()),
    }
    groups = (
        with_labels(processes)
        .filter("exports")
        .select(
            "app_name",
            "job",
            posexplode(array(*map(sort_array, strategies.values()))).alias(
                "way", "key"
            ),
        )
        .fillna({"app_name": ""})
        .groupBy("app_name", "way", "job", "key")
        .count()
    )
    return groups.groupBy("app_name").agg(
        expr("sum(IF(way = 0, count, 0)) AS process_count"),
        *(
            expr(f"count_if(way = {index}) AS {name}")
            for index, name in enumerate(strategies)
        ),
    )
