"""Brute-force reference implementations for logic that SQL cannot express, and accuracy checks for estimates."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from metricloom.model import QUANTILES
from tests.comparing import select

QUANTILE_LEVELS = {name: float(level) for name, level in QUANTILES.items()}


def get_provided_names(event: dict) -> set[str]:
    return {name or "" for name in event["provided_names"] or []}


def replay_events(events: list[dict]) -> tuple[list[dict], dict[int, dict[int, dict]]]:
    """Return each registration attempt's outcome and the final active registration event per process and collector."""
    attempts, registries = [], defaultdict(dict)
    for event in sorted(events, key=lambda e: (e["snapshot_id"], e["event_id"])):
        registry, collector = registries[event["process_id"]], event["collector_seq"]
        if event["event_kind"] == "clear":
            registry.clear()
        elif event["event_kind"] == "unregister":
            registry.pop(collector, None)
        elif event["event_kind"] == "register" and collector is not None:
            conflicts = [
                (name, owner)
                for owner, registration in registry.items()
                for name in get_provided_names(registration) & get_provided_names(event)
            ]
            outcome = (
                "repeated"
                if collector in registry
                else "refused" if conflicts else "accepted"
            )
            if outcome == "accepted":
                registry[collector] = event
            name, blocked_by = min(conflicts) if outcome == "refused" else (None, None)
            key = {
                column: event[column]
                for column in ("event_id", "process_id", "collector_seq")
            }
            attempts.append(
                key | {"outcome": outcome, "clash_name": name, "blocked_by": blocked_by}
            )
    return attempts, registries


def expected_registered_collectors(fleet: str) -> list[dict]:
    _, registries = replay_events(
        select(fleet, "SELECT DISTINCT * FROM collector_events")
    )
    return [
        {
            column: event[column]
            for column in ("process_id", "collector_seq", "event_id", "snapshot_id")
        }
        | {"name_count": len(get_provided_names(event))}
        for registry in registries.values()
        for event in registry.values()
    ]


def metric_of(row: dict) -> tuple:
    return row["process_id"], row["metric_name"], row["kind"]


def is_near_quantile(
    estimate: float,
    sorted_values: list[int],
    level: float,
    rank_error: float,
    value_error: float = 0,
) -> bool:
    """Check that the estimate is within relative `value_error` of a value ranked within `rank_error` of `level`."""
    n = len(sorted_values)
    candidates = set(
        sorted_values[
            max(int((level - rank_error) * n) - 1, 0) : int((level + rank_error) * n)
            + 2
        ]
    )
    return any(
        abs(estimate - value) <= value_error * abs(value)
        and bisect_left(sorted_values, value) <= (level + rank_error) * n
        and bisect_right(sorted_values, value) >= (level - rank_error) * n
        for value in candidates
    )
