"""Track the registration lifecycle of each process's collectors and filter samples by registration state."""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, isnull, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from metricloom.model import JMX_COLLECTOR, REGISTRY_COLLECTOR, SCOPE_KEY
from metricloom.operators.ordered import (
    next_non_null,
    previous_non_null,
    with_window_measures,
    snapshot_slices,
)
from metricloom.operators.reports import ReportPartitioner
from metricloom.operators.skew import lookup
from metricloom.session import materialize, run_concurrently

COLLECTOR_KEY = ("process_id", "collector_seq")
EVENT_ORDER = ("snapshot_id", "event_id")
LANE_KEY = ("process_id", "clear_event_id", "lane")
MAX_LANE_MERGE_ITERATIONS = 4
NAME_CLAIM_KEY = ("process_id", "name")
BUILT_IN_COLLECTORS = {"readings": REGISTRY_COLLECTOR, "jmx_attributes": JMX_COLLECTOR}
IS_REGISTERED_SQL = (
    "last_move IS NOT NULL AND coalesce(last_move.removed_at > snapshot_id, true)"
)
ATTEMPT_SCHEMA = pa.schema(
    {
        "event_id": pa.int64(),
        "process_id": pa.int64(),
        "snapshot_id": pa.int64(),
        "collector_seq": pa.int32(),
        "name_count": pa.int32(),
        "outcome": pa.string(),
        "clash_name": pa.string(),
        "blocked_by": pa.int32(),
        "removed_at": pa.int64(),
    }
)
BATCH_ROWS = 10_000


def resolve_registration_attempts(events: DataFrame) -> DataFrame:
    """Classify each `register` event as `accepted`, `repeated`, or `refused` due to a name conflict.

    For an accepted attempt, `removed_at` is the first snapshot that no longer includes the collector, if any.

    A collector with no name conflicts is never refused, so its adjacent events determine the outcome. For conflicting
    collectors, each outcome depends on earlier ones, so events must be replayed in order. To keep replays short,
    events are partitioned into independent lanes, split at each `clear` and by group of conflicting collectors.
    Each lane is streamed in sorted order, so only the currently registered collectors are held in memory.
    """
    registration_events, lanes = run_concurrently(
        events.sparkSession,
        lambda: materialize(_get_registration_events(events)),
        lambda: assign_conflict_lanes(events),
    )
    replayed = (
        lookup(registration_events, lanes, COLLECTOR_KEY)
        .repartition(*LANE_KEY)
        .sortWithinPartitions(*LANE_KEY, *EVENT_ORDER)
        .mapInArrow(_replay_lanes, from_arrow_schema(ATTEMPT_SCHEMA))
    )
    non_conflicting = _resolve_non_conflicting_attempts(
        lookup(registration_events, lanes, COLLECTOR_KEY, "left_anti")
    )
    return replayed.unionByName(non_conflicting, allowMissingColumns=True)


def assign_conflict_lanes(events: DataFrame) -> DataFrame:
    """Assign a `lane` to each collector with a name conflict. Collectors in one connected component share a lane.

    Lanes that share a name are merged iteratively. A process that does not converge within
    `MAX_LANE_MERGE_ITERATIONS` falls back to a single lane.
    """
    registrations = events.where(
        "event_kind = 'register' AND collector_seq IS NOT NULL"
    )
    claims = registrations.select(
        *COLLECTOR_KEY,
        explode(_distinct_provided_names()).alias("name"),
        expr("collector_seq AS lane"),
    )
    conflicting_claims = lookup(
        claims.distinct(), _find_cross_lane_names(claims), NAME_CLAIM_KEY
    )
    for _ in range(MAX_LANE_MERGE_ITERATIONS):
        lane_mapping = conflicting_claims.groupBy("process_id", "lane").agg(
            expr("min(coalesce(least, lane)) AS merged")
        )
        merged = lookup(
            conflicting_claims, lane_mapping, ["process_id", "lane"]
        ).selectExpr(*COLLECTOR_KEY, "name", "merged AS lane")
        claims = materialize(merged)
        if _find_cross_lane_names(claims).isEmpty():
            return claims.drop("name").distinct()
        conflicting_claims = lookup(
            claims, _find_cross_lane_names(claims), NAME_CLAIM_KEY, "left"
        )
    fallback_lanes = (
        _find_cross_lane_names(claims)
        .groupBy("process_id")
        .agg(expr("min(least) AS single"))
    )
    lanes = lookup(claims, fallback_lanes, ["process_id"], "left")
    return lanes.selectExpr(*COLLECTOR_KEY, "coalesce(single, lane) AS lane").distinct()


def get_registered_collectors(events: DataFrame) -> DataFrame:
    """Return the collectors still registered after all events, each with its accepted registration event."""
    return (
        resolve_registration_attempts(events)
        .where("outcome = 'accepted' AND removed_at IS NULL")
        .select(*COLLECTOR_KEY, "event_id", "snapshot_id", "name_count")
    )


def filter_events_since_last_clear(events: DataFrame) -> DataFrame:
    """Keep the events after each process's last `clear`, if any. Only these affect current registrations."""
    position = struct(*EVENT_ORDER)
    last_clears = (
        events.where("event_kind = 'clear'")
        .groupBy("process_id")
        .agg(F.max(position).alias("last_clear"))
    )
    is_after_last_clear = isnull("last_clear") | (position > col("last_clear"))
    return (
        lookup(events, last_clears, ["process_id"], "left")
        .where(is_after_last_clear)
        .drop("last_clear")
    )


def filter_registered_samples(samples: DataFrame, events: DataFrame) -> DataFrame:
    """Keep the samples whose collector was accepted and still registered at the time of their report."""
    return _filter_samples_by_reports(
        samples, _join_latest_accepted_attempt(samples, events).where(IS_REGISTERED_SQL)
    )


def filter_registered_sources(
    sources: Mapping[str, DataFrame],
    events: DataFrame,
    reports: ReportPartitioner = ReportPartitioner(),
) -> dict[str, DataFrame]:
    """Filter each export source as `filter_registered_samples` does, partitioning the rows with `reports`.

    Every process starts with the built-in collectors registered.
    """
    built_in_seqs_sql = ", ".join(map(str, BUILT_IN_COLLECTORS.values()))
    initial_collectors = (
        events.select("process_id")
        .distinct()
        .selectExpr("*", f"explode(array({built_in_seqs_sql})) AS collector_seq")
    )
    min_long_sql = f"{-(2**63)}L"
    initial_events = initial_collectors.selectExpr(
        "*",
        "'register' AS event_kind",
        f"{min_long_sql} AS snapshot_id",
        f"{min_long_sql} + collector_seq AS event_id",
    )
    sources_with_collector = {
        table: (
            df.withColumn("collector_seq", lit(BUILT_IN_COLLECTORS[table]))
            if table in BUILT_IN_COLLECTORS
            else df
        )
        for table, df in sources.items()
    }
    lookup_keys = reduce(
        DataFrame.union,
        (
            df.select(*COLLECTOR_KEY, "snapshot_id")
            for df in sources_with_collector.values()
        ),
    )
    built_in_without_events_sql = (
        f"last_move IS NULL AND collector_seq IN ({built_in_seqs_sql})"
    )
    with_latest_attempt = _join_latest_accepted_attempt(
        lookup_keys, events.unionByName(initial_events, allowMissingColumns=True)
    )
    registered = with_latest_attempt.where(
        f"{IS_REGISTERED_SQL} OR {built_in_without_events_sql}"
    )
    collectors_by_report = materialize(
        registered.groupBy(*SCOPE_KEY).agg(
            collect_list("collector_seq").alias("_present")
        )
    )
    is_present_sql = "array_contains(_present, collector_seq)"
    return {
        table: reports.join(reports.gather(df), collectors_by_report)
        .where(is_present_sql)
        .select(sources[table].columns)
        for table, df in sources_with_collector.items()
    }


def drop_collectors(samples: DataFrame, events: DataFrame) -> DataFrame:
    """Drop samples whose collector was unregistered or cleared as of their report. Registration is not required."""
    registration_events = _get_registration_events(events).withColumn(
        "removed_at", expr("IF(event_kind = 'register', cleared_at, snapshot_id)")
    )
    first_clears = (
        events.where("event_kind = 'clear'")
        .groupBy("process_id")
        .agg(expr("min(snapshot_id) AS first_clear"))
    )
    active_reports = lookup(
        _asof_join_latest_event(samples, registration_events),
        first_clears,
        ["process_id"],
        "left",
    ).where(
        "coalesce(IF(last_move IS NULL, first_clear, last_move.removed_at) > snapshot_id, true)"
    )
    return _filter_samples_by_reports(samples, active_reports)


def _get_registration_events(events: DataFrame) -> DataFrame:
    """Return distinct register and unregister events, with deduplicated names and the process's next clear event."""
    valid_events = (
        events.where(
            "event_kind = 'clear' OR event_kind IN ('register', 'unregister') AND collector_seq IS NOT NULL"
        )
        .withColumn("provided_names", _distinct_provided_names())
        .distinct()
    )
    next_clear = next_non_null(
        expr("IF(event_kind = 'clear', struct(snapshot_id, event_id), NULL)")
    )
    return (
        with_window_measures(
            valid_events,
            ["process_id"],
            EVENT_ORDER,
            snapshot_slices(),
            clear=next_clear,
        )
        .where("event_kind != 'clear'")
        .selectExpr(
            *events.columns,
            "clear.event_id AS clear_event_id",
            "clear.snapshot_id AS cleared_at",
        )
    )


def _distinct_provided_names() -> Column:
    return expr(
        "array_distinct(transform(coalesce(provided_names, array()), name -> coalesce(name, '')))"
    )


def _find_cross_lane_names(claims: DataFrame) -> DataFrame:
    """Return the names claimed by more than one lane, with the minimum lane id as `least`."""
    lane_ranges = claims.groupBy(*NAME_CLAIM_KEY).agg(
        expr("min(lane) AS least"), expr("max(lane) AS most")
    )
    return lane_ranges.where("least < most").drop("most")


def _resolve_non_conflicting_attempts(events: DataFrame) -> DataFrame:
    """Mark an attempt `repeated` if the previous event was also a `register`, else `accepted` until the next removal."""
    next_removal = next_non_null(
        expr("IF(event_kind = 'unregister', snapshot_id, NULL)")
    )
    partition_cols = [*COLLECTOR_KEY, "clear_event_id"]
    windowed = with_window_measures(
        events,
        partition_cols,
        EVENT_ORDER,
        snapshot_slices(),
        before=previous_non_null("event_kind"),
        removal=next_removal,
    )
    return windowed.where("event_kind = 'register'").selectExpr(
        *COLLECTOR_KEY,
        *EVENT_ORDER,
        "size(provided_names) AS name_count",
        "IF(before = 'register', 'repeated', 'accepted') AS outcome",
        "IF(before = 'register', NULL, coalesce(removal, cleared_at)) AS removed_at",
    )


def _replay_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    events = (event for batch in batches for event in batch.to_pylist())
    attempts = (
        attempt
        for _, lane_events in groupby(events, itemgetter(*LANE_KEY))
        for attempt in _replay_lane(lane_events)
    )
    while chunk := list(islice(attempts, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema=ATTEMPT_SCHEMA)


def _replay_lane(lane_events: Iterable[dict]) -> Iterator[dict]:
    """Resolve one lane's registration attempts. Accepted attempts are buffered until their `removed_at` is known."""
    registered: dict[int, dict] = {}
    collector_by_name: dict[str, int] = {}
    for event in lane_events:
        collector, names = event["collector_seq"], event["provided_names"]
        attempt = event | {"name_count": len(names)}
        if event["event_kind"] == "unregister":
            if removed := registered.pop(collector, None):
                for name in removed["provided_names"]:
                    del collector_by_name[name]
                yield removed | {"removed_at": event["snapshot_id"]}
        elif collector in registered:
            yield attempt | {"outcome": "repeated"}
        elif conflicts := [name for name in names if name in collector_by_name]:
            yield attempt | {
                "outcome": "refused",
                "clash_name": min(conflicts),
                "blocked_by": collector_by_name[min(conflicts)],
            }
        else:
            registered[collector] = attempt | {
                "outcome": "accepted",
                "removed_at": event["cleared_at"],
            }
            collector_by_name.update(dict.fromkeys(names, collector))
    yield from registered.values()


def _join_latest_accepted_attempt(samples: DataFrame, events: DataFrame) -> DataFrame:
    return _asof_join_latest_event(
        samples,
        materialize(
            resolve_registration_attempts(events).where("outcome = 'accepted'")
        ),
    )


def _asof_join_latest_event(samples: DataFrame, events: DataFrame) -> DataFrame:
    """As-of join each (collector, snapshot) in `samples` to the collector's latest event at or before that snapshot."""
    reports = samples.selectExpr(
        *COLLECTOR_KEY, "snapshot_id", "true AS is_report"
    ).distinct()
    timeline = reports.unionByName(
        events.selectExpr(
            *COLLECTOR_KEY,
            *EVENT_ORDER,
            "false AS is_report",
            "struct(removed_at) AS move",
        ),
        allowMissingColumns=True,
    )
    sort_cols = ["snapshot_id", "is_report", "event_id"]
    return with_window_measures(
        timeline,
        COLLECTOR_KEY,
        sort_cols,
        snapshot_slices(),
        last_move=previous_non_null("move"),
    ).where("is_report")


def _filter_samples_by_reports(samples: DataFrame, reports: DataFrame) -> DataFrame:
    join_keys = [*COLLECTOR_KEY, "snapshot_id"]
    return lookup(samples, reports.select(*join_keys), join_keys, "left_semi")
