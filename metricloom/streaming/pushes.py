"""Streaming jobs over the push log, which may contain late and duplicate records."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, struct

from metricloom.analytics.gateway import SESSION_GAP, activity_spans, group_sessions
from metricloom.model import GATEWAY_GROUP_KEY
from metricloom.operators.pushes import (
    GROUP_FAMILY_KEY,
    PUSH_ORDER,
    filter_accepted_pushes,
    explode_pushed_families,
)
from metricloom.sinks.table import Table
from metricloom.streaming.job import StreamJob


class ServedFamilies(StreamJob):
    """Maintains `families`: the latest metric family per group and name, with its samples and a `push_count`."""

    def __init__(self, pushes: DataFrame, folder: str):
        super().__init__(pushes, folder)
        self.families = Table(self.spark, f"{folder}/families", GROUP_FAMILY_KEY)

    def changes(self) -> DataFrame:
        version = struct(*PUSH_ORDER, "family_type", "help", "samples", "sample_count")
        return (
            explode_pushed_families(
                filter_accepted_pushes(self.source).dropDuplicates(["push_id"])
            )
            .groupBy(*GROUP_FAMILY_KEY)
            .agg(
                max_by(version, struct(*PUSH_ORDER)).alias("newest"),
                expr("count(*) AS push_count"),
            )
            .select(*GROUP_FAMILY_KEY, "newest.*", "push_count")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.families.upsert(batch)


class GroupSessions(StreamJob):
    """Sessionizes each group's pushes, ending a session when the group is inactive for longer than `gap`.

    A late push may merge two sessions, which makes sessions unsuitable as state. The job instead stores `spans`
    for fixed time slots, so each push updates only one row, and `sessions` merges them at read time.
    """

    def __init__(self, pushes: DataFrame, folder: str, gap: timedelta = SESSION_GAP):
        super().__init__(pushes, folder)
        self.gap = gap
        self.spans = Table(self.spark, f"{folder}/spans", [*GATEWAY_GROUP_KEY, "slot"])

    def changes(self) -> DataFrame:
        attempts = self.source.select(*GATEWAY_GROUP_KEY, *PUSH_ORDER, "http_status")
        return activity_spans(attempts.dropDuplicates(["push_id"]), self.gap)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.spans.upsert(batch)

    def sessions(self) -> DataFrame:
        return group_sessions(self.spans.read(), self.gap)
