"""Streaming ingestion of readings from JSON lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from metricloom.plans.spool import ReadingStore
from metricloom.sinks.table import Table
from metricloom.sources.spool import parse_lines
from metricloom.streaming.job import StreamJob

FAULT_TYPES = ("blank", "malformed", "incomplete")


class LineLoader(StreamJob):
    """Merges each batch into a `ReadingStore` and records line counts per file."""

    def __init__(self, lines: DataFrame, folder: str):
        super().__init__(lines, folder)
        self.store = ReadingStore(self.spark, folder)
        self.tallies = Table(self.spark, f"{folder}/tallies", ["batch_id", "file_name"])

    def changes(self) -> DataFrame:
        return parse_lines(self.source)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with self.reusable(batch) as parsed:
            self.store.merge(parsed)
            self.tallies.upsert(
                parsed.groupBy(expr(f"{batch_id}L AS batch_id"), "file_name").agg(
                    expr("count(*) AS line_count"),
                    *(
                        expr(f"count_if(fault = '{fault}') AS {fault}")
                        for fault in FAULT_TYPES
                    ),
                )
            )

    def accounts(self) -> DataFrame:
        """Return line counts per file by current status. A valid line that is not stored counts as superseded."""
        sum_exprs = (
            expr(f"sum({name}) AS {name}") for name in ("line_count", *FAULT_TYPES)
        )
        loaded_stats = (
            self.store.readings.read()
            .groupBy("file_name")
            .agg(
                expr("count(*) AS loaded"), expr("max(reported_at) AS last_reported_at")
            )
        )
        return (
            self.tallies.read()
            .groupBy("file_name")
            .agg(*sum_exprs)
            .join(loaded_stats, "file_name", "left")
            .fillna({"loaded": 0})
            .withColumn(
                "superseded", expr(" - ".join(["line_count", "loaded", *FAULT_TYPES]))
            )
            .select(
                "file_name",
                "line_count",
                "loaded",
                "superseded",
                *FAULT_TYPES,
                "last_reported_at",
            )
        )
