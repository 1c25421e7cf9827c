"""Streaming jobs whose results can be invalidated by late-arriving data.

A running aggregate cannot be corrected for an out-of-order row, so these jobs store the relevant rows
in a bucketed table and recompute only the sequences affected by each batch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import greatest, lag

from metricloom.analytics.series import HEAP_USAGE, gauge_points, threshold_alerts
from metricloom.model import EVENT_KEY, READING_KEY, SERIES_KEY
from metricloom.operators.collectors import (
    get_registered_collectors,
    filter_events_since_last_clear,
)
from metricloom.operators.ordered import snapshot_slices
from metricloom.operators.skew import deduplicate_by_key
from metricloom.sinks.table import Table, process_bucket, report_bucket
from metricloom.streaming.job import StreamJob

SLICE_KEY = (*SERIES_KEY, "slice")


class ThresholdAlerts(StreamJob):
    """Maintains `alerts`: runs of at least `run_length` consecutive gauge readings above `threshold`.

    The `history` table stores every point, and each batch reads only the affected slices. `points` keeps only
    the points above the threshold and those that could end a run, so a healthy series adds one row per slice.
    """

    def __init__(
        self,
        readings: DataFrame,
        folder: str,
        name_ending: str = HEAP_USAGE,
        threshold: float = 0.9,
        run_length: int = 3,
    ):
        if run_length < 1:
            raise ValueError("an alert needs a run of at least one reading")
        super().__init__(readings, folder)
        self.name_ending = name_ending
        self.threshold = threshold
        self.run_length = run_length
        self.history = Table(
            self.spark, f"{folder}/history", READING_KEY, bucket=report_bucket()
        )
        self.points = Table(
            self.spark, f"{folder}/points", SLICE_KEY, bucket=process_bucket()
        )
        self.alerts = Table(self.spark, f"{folder}/alerts", SERIES_KEY)

    def changes(self) -> DataFrame:
        return gauge_points(self.source, self.name_ending).withColumn(
            "slice", snapshot_slices()
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        slices = self.history.matching(
            self.history.upsert(deduplicate_by_key(batch, READING_KEY)), SLICE_KEY
        )
        prev_value = lag("value").over(
            Window.partitionBy(*SLICE_KEY).orderBy("snapshot_id")
        )
        is_relevant = prev_value.isNull() | (
            greatest(prev_value, "value") > self.threshold
        )
        relevant_points = self.points.upsert(
            slices.withColumn("matters", is_relevant).filter("matters").drop("matters")
        )
        affected_series = relevant_points.select(*SERIES_KEY).distinct()
        with self.reusable(self.points.matching(affected_series, SERIES_KEY)) as points:
            self.alerts.upsert(
                threshold_alerts(points, self.threshold, self.run_length),
                covering=affected_series,
            )


class CollectorRegistry(StreamJob):
    """Maintains `collectors`: the currently registered collectors of each process."""

    def __init__(self, events: DataFrame, folder: str):
        super().__init__(events, folder)
        self.events = Table(
            self.spark, f"{folder}/events", EVENT_KEY, bucket=process_bucket()
        )
        self.collectors = Table(self.spark, f"{folder}/collectors", ["process_id"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        affected_processes = (
            self.events.upsert(deduplicate_by_key(batch, ["event_id"]))
            .select("process_id")
            .distinct()
        )
        history = self.events.matching(affected_processes, ["process_id"])
        with self.reusable(filter_events_since_last_clear(history)) as events:
            self.collectors.upsert(
                get_registered_collectors(events), covering=affected_processes
            )
