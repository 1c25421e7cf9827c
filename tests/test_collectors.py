"""Test collector registration against a sequential replay of all events."""

import random
from collections import defaultdict
from math import inf
from operator import itemgetter

from metricloom.operators.collectors import (
    resolve_registration_attempts,
    assign_conflict_lanes,
)
from metricloom.queries import exports, samples, streams
from tests.brute_force import expected_registered_collectors, replay_events
from tests.comparing import assert_same_rows, select


def test_registration_outcomes_match_sequential_replay(spark, fleet):
    attempts, _ = replay_events(
        select(fleet, "SELECT DISTINCT * FROM collector_events")
    )
    assert {attempt["outcome"] for attempt in attempts} == {
        "accepted",
        "repeated",
        "refused",
    }
    assert_same_rows(samples.first_collector_wins(spark, fleet), attempts)


def test_final_streaming_registry_matches_sequential_replay(spark, fleet):
    assert_same_rows(
        streams.stream_collector_registry(spark, fleet),
        expected_registered_collectors(fleet),
    )


def test_reports_include_collectors_registered_as_of_snapshot(spark, fleet):
    events = defaultdict(list)
    rows_by_family = defaultdict(list)
    for event in select(fleet, "SELECT DISTINCT * FROM collector_events"):
        events[event["process_id"]].append(event)
    for row in select(
        fleet,
        "SELECT * EXCLUDE (reported_at, help, timestamp_ms, labels) FROM sample_rows",
    ):
        process, snapshot = row["process_id"], row["snapshot_id"]
        _, registered = replay_events(
            [event for event in events[process] if event["snapshot_id"] <= snapshot]
        )
        if row["collector_seq"] in registered[process]:
            rows_by_family[
                process, snapshot, row["family_name"], row["family_type"]
            ].append(row)
    expected = [
        row
        for rows in rows_by_family.values()
        for row in rows
        if (row["collector_seq"], row["origin"])
        == max((other["collector_seq"], other["origin"]) for other in rows)
    ]
    assert_same_rows(samples.read_registry(spark, fleet), expected)


def test_export_registered_preregisters_built_in_collectors(spark, fleet):
    events = defaultdict(list)
    rows_by_family = defaultdict(list)
    for event in select(fleet, "SELECT DISTINCT * FROM collector_events"):
        events[event["process_id"]].append(event)
    routed_sql = """SELECT collected.* EXCLUDE (own_labels, built_in), job, group_key,
        array_to_string([l.name || '=' || l.value FOR l IN own_labels || if(built_in, extra, [])], ',') AS sample_labels
        FROM collected JOIN routes USING (process_id)"""
    for row in select(fleet, routed_sql):
        process, snapshot = row["process_id"], row["snapshot_id"]
        initial_events = [
            make_register_event(-inf, collector) | {"process_id": process}
            for collector in (0, 1)
        ]
        _, registered = replay_events(
            initial_events
            + [event for event in events[process] if event["snapshot_id"] <= snapshot]
        )
        if row["collector_seq"] in registered[process]:
            rows_by_family[
                process, snapshot, row["family_name"], row["family_type"]
            ].append(row)
    instance_key = itemgetter("collector_seq", "origin")
    expected = [
        row
        for rows in rows_by_family.values()
        for row in rows
        if instance_key(row) == max(map(instance_key, rows))
    ]
    assert_same_rows(exports.export_registered(spark, fleet), expected)
    assert_same_rows(streams.stream_export_registered(spark, fleet), expected)


def make_register_event(position: float, collector: int, *names: str) -> dict:
    id_fields = {"event_id": position, "process_id": 1, "snapshot_id": position}
    return id_fields | {
        "event_kind": "register",
        "collector_seq": collector,
        "provided_names": list(names),
    }


def test_lanes_are_assigned_only_to_conflicting_collectors(table):
    names = {2: ["a"], 3: ["a", "b"], 4: ["b"], 5: ["c"], 6: ["c"], 7: ["own"], 8: []}
    events = table(
        "collector_events",
        *(make_register_event(seq, seq, *names[seq]) for seq in names),
    )
    assert dict(assign_conflict_lanes(events).drop("process_id").collect()) == {
        2: 2,
        3: 2,
        4: 2,
        5: 5,
        6: 5,
    }


def test_long_history_with_chained_conflicts_matches_sequential_replay(table):
    rng, events = random.Random(0), []
    for position in range(6_000):
        collector = rng.randrange(60)
        names = (
            [f"link {collector}", f"link {collector + 1}"]
            if collector < 40
            else [f"own {collector}"]
        )
        kind = rng.choices(["register", "unregister", "clear"], [600, 400, 1])[0]
        provided_names = rng.sample(names, rng.randint(1, len(names)))
        events.append(
            make_register_event(position, collector, *provided_names)
            | {"event_kind": kind}
        )
    attempts, _ = replay_events(events)
    assert_same_rows(
        resolve_registration_attempts(table("collector_events", *events)).select(
            *attempts[0]
        ),
        attempts,
    )
