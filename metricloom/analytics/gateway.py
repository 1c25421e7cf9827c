"""Gateway analytics derived from the push log: growth, stale families, version history and outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc, expr, lag, lit, struct, when

from metricloom.functions.times import HOUR, floor_time, seconds_between
from metricloom.model import GATEWAY_GROUP_KEY
from metricloom.operators.ordered import (
    next_non_null,
    overall_max,
    overall_sum,
    running_sum,
    with_window_measures,
    time_slices,
)
from metricloom.operators.pushes import (
    GROUP_FAMILY_KEY,
    PUSH_ORDER,
    filter_accepted_pushes,
    normalize_group_keys,
    get_current_families,
    explode_pushed_families,
    was_accepted,
)
from metricloom.operators.skew import first_per_key, lookup

SESSION_GAP = timedelta(minutes=30)


def group_growth(pushes: DataFrame) -> DataFrame:
    """Count the groups, families and samples stored in the gateway per job, for each hour with pushes.

    Pushes are first aggregated into hourly deltas, so the cumulative windows contain one row per hour.
    """
    accepted = filter_accepted_pushes(pushes).withColumn(
        "hour_start", floor_time("pushed_at", HOUR)
    )
    group_deltas = (
        accepted.select(*GATEWAY_GROUP_KEY, "hour_start")
        .distinct()
        .withColumn(
            "before",
            lag("hour_start").over(
                Window.partitionBy(*GATEWAY_GROUP_KEY).orderBy("hour_start")
            ),
        )
        .selectExpr(
            "job",
            "hour_start",
            "int(before IS NULL) AS groups",
            "0 AS families",
            "0L AS samples",
        )
    )
    family_deltas = (
        explode_pushed_families(accepted)
        .groupBy(*GROUP_FAMILY_KEY, "hour_start")
        .agg(expr("max_by(sample_count, struct(pushed_at, push_id)) AS size"))
        .withColumn(
            "before",
            lag("size").over(
                Window.partitionBy(*GROUP_FAMILY_KEY).orderBy("hour_start")
            ),
        )
        .selectExpr(
            "job",
            "hour_start",
            "0 AS groups",
            "int(before IS NULL) AS families",
            "size - nvl(before, 0) AS samples",
        )
    )
    total_to_delta = {
        "group_count": "groups",
        "family_count": "families",
        "sample_count": "samples",
    }
    cumulative_window = Window.partitionBy("job").orderBy("hour_start")
    return (
        group_deltas.unionByName(family_deltas)
        .groupBy("job", "hour_start")
        .agg(*(expr(f"sum({delta}) AS {delta}") for delta in total_to_delta.values()))
        .withColumns(
            {
                total: F.sum(delta).over(cumulative_window)
                for total, delta in total_to_delta.items()
            }
        )
        .selectExpr("job", "hour_start", "groups AS new_groups", *total_to_delta)
    )


def stale_families(pushes: DataFrame) -> DataFrame:
    """Find families that are still served but were missing from their group's latest push."""
    numbered_pushes = with_window_measures(
        filter_accepted_pushes(pushes)
        .select(*GATEWAY_GROUP_KEY, *PUSH_ORDER)
        .distinct(),
        GATEWAY_GROUP_KEY,
        PUSH_ORDER,
        time_slices("pushed_at"),
        number=running_sum(lit(1)),
        total=overall_sum(lit(1)),
        last_pushed_at=overall_max("pushed_at"),
    )
    superseded_pushes = numbered_pushes.filter("number < total").select(
        "push_id",
        expr("total - number AS missed_pushes"),
        seconds_between("pushed_at", "last_pushed_at").alias("age_seconds"),
    )
    return lookup(get_current_families(pushes), superseded_pushes, ["push_id"]).select(
        *GROUP_FAMILY_KEY, "push_id", "missed_pushes", "age_seconds"
    )


def family_history(pushes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of families. Each version is valid from its push until the family's next push."""
    pushed_families = explode_pushed_families(filter_accepted_pushes(pushes)).select(
        *GROUP_FAMILY_KEY, *PUSH_ORDER, "family_type", "sample_count"
    )
    versions = with_window_measures(
        pushed_families.distinct(),
        GROUP_FAMILY_KEY,
        PUSH_ORDER,
        time_slices("pushed_at"),
        version=running_sum(lit(1)),
        valid_to=next_non_null("pushed_at"),
    )
    return versions.selectExpr(
        *GROUP_FAMILY_KEY,
        "push_id",
        "version",
        "family_type",
        "sample_count",
        "pushed_at AS valid_from",
        "valid_to",
    )


def type_conflicts(pushes: DataFrame) -> DataFrame:
    """Find current families whose type differs from the most common type for that name across all jobs."""
    current_families = get_current_families(pushes).selectExpr(
        *GROUP_FAMILY_KEY, "push_id", "coalesce(family_type, 'UNKNOWN') AS family_type"
    )
    type_counts = current_families.groupBy(
        "family_name", expr("family_type AS usual_type")
    ).agg(expr("count(*) AS usual_count"))
    most_common_types = first_per_key(
        type_counts, ["family_name"], desc("usual_count"), "usual_type"
    )
    return (
        lookup(current_families, most_common_types, ["family_name"])
        .filter("family_type != usual_type")
        .select(*current_families.columns, "usual_type", "usual_count")
    )


def push_outages(pushes: DataFrame) -> DataFrame:
    """Find runs of consecutive failed pushes per group. Failures are grouped by the next successful push."""
    attempts = (
        normalize_group_keys(pushes)
        .select(*GATEWAY_GROUP_KEY, *PUSH_ORDER, "http_status")
        .distinct()
    )
    next_success = next_non_null(when(was_accepted(), struct(*PUSH_ORDER)))
    return (
        with_window_measures(
            attempts,
            GATEWAY_GROUP_KEY,
            PUSH_ORDER,
            time_slices("pushed_at"),
            recovery=next_success,
        )
        .filter(~was_accepted())
        .groupBy(*GATEWAY_GROUP_KEY, "recovery")
        .agg(
            expr("min(struct(pushed_at, push_id)) AS onset"),
            expr("count(*) AS failed_count"),
            expr("count_if(http_status IS NULL) AS unanswered_count"),
        )
        .selectExpr(
            "onset.push_id AS first_push_id",
            *GATEWAY_GROUP_KEY,
            "onset.pushed_at AS started_at",
            "recovery.pushed_at AS recovered_at",
            "failed_count",
            "unanswered_count",
        )
    )


def activity_spans(pushes: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate deduplicated pushes, batch or streaming, per group and tumbling window of length `gap`.

    Pushes in the same window are at most `gap` apart, so a session boundary never falls inside a span.
    """
    return (
        normalize_group_keys(pushes)
        .groupBy(
            *GATEWAY_GROUP_KEY,
            floor_time("pushed_at", gap // timedelta(microseconds=1)).alias("slot"),
        )
        .agg(
            expr("min_by(push_id, struct(pushed_at, push_id)) AS first_push_id"),
            expr("min(pushed_at) AS started_at"),
            expr("max(pushed_at) AS ended_at"),
            expr("count(*) AS push_count"),
            count_if(~was_accepted()).alias("failed_count"),
        )
    )


def group_sessions(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge `activity_spans` into sessions, starting a new session only after inactivity longer than `gap`."""
    group_window = Window.partitionBy(*GATEWAY_GROUP_KEY).orderBy("slot")
    idle_seconds = seconds_between(lag("ended_at").over(group_window), "started_at")
    return (
        spans.withColumn("opens", idle_seconds > gap.total_seconds())
        .withColumn("session", count_if("opens").over(group_window))
        .groupBy(*GATEWAY_GROUP_KEY, "session")
        .agg(
            expr("min_by(first_push_id, slot) AS first_push_id"),
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(push_count) AS push_count"),
            expr("sum(failed_count) AS failed_count"),
        )
        .select(
            "first_push_id",
            *GATEWAY_GROUP_KEY,
            "started_at",
            "ended_at",
            "push_count",
            "failed_count",
        )
    )
