"""Backfill historical data into a date-partitioned table.

An interruption loses at most one day's work, and late-arriving rows are still processed.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, lit, timestamp_micros

from metricloom.functions.times import utc_date
from metricloom.model import ATTRIBUTE_KEY, FAMILY_KEY, SCOPE_KEY
from metricloom.operators.decorate import get_report_times
from metricloom.operators.export import Sources, export_reports
from metricloom.operators.jmx import find_malformed_beans
from metricloom.operators.reports import ReportPartitioner
from metricloom.options import ExportOptions
from metricloom.plans.export import get_enabled_sources, get_collector_events_if_enabled
from metricloom.plans.fleet import store_routes
from metricloom.session import run_concurrently
from metricloom.sinks.table import Table
from metricloom.sources.inputs import Inputs


class PendingDay(NamedTuple):
    """A day whose reports received rows in ingestion batches (`intakes`) that have not been exported yet.

    `span` is the time range of those reports in epoch microseconds.
    """

    day: date
    intakes: list[int]
    span: tuple[int, int]
    has_revisions: bool


class ReportCalendar:
    """Tracks each report, its date, and the ingestion batch (`intake`) that last added a row to it.

    Each batch reads only new or modified input files. It marks them as processed last, so it is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.files = Table(spark, f"{folder}/calendar/files")
        self.reports = Table(
            spark, f"{folder}/calendar/reports", SCOPE_KEY, partition_by=["report_date"]
        )
        self.days = Table(spark, f"{folder}/calendar/days", ["intake"])
        self.quarantine = Table(spark, f"{folder}/quarantine/attributes", ATTRIBUTE_KEY)

    def take_in(self, inputs: Inputs, tables: list[str]) -> None:
        input_files = inputs.files(*tables)
        new_files = input_files.join(
            self.files.read(like=input_files), input_files.columns, "left_anti"
        ).toArrow()
        table_paths = (
            new_files.group_by("table").aggregate([("path", "list")]).to_pylist()
        )
        sources = {
            row["table"]: inputs.read_files(row["table"], row["path_list"])
            for row in table_paths
        }
        if not sources:
            return
        ingestion_id = len(self.files.batches) + 1
        steps = [
            lambda: self._note_reports(
                get_report_times(*sources.values()), ingestion_id
            )
        ]
        if "jmx_attributes" in sources:
            steps.append(
                lambda: self.quarantine.upsert(
                    find_malformed_beans(sources["jmx_attributes"])
                )
            )
        run_concurrently(inputs.spark, *steps)
        self.files.append(
            inputs.spark.createDataFrame(new_files), batch=str(ingestion_id)
        )

    def due_days(self, committed_batches: frozenset[str]) -> list[PendingDay]:
        """Return the pending days, earliest first, given the committed export batch IDs (`<day>@<last intake>`)."""
        watermarks = {}
        for day, _, ingestion_id in (
            batch_id.partition("@") for batch_id in committed_batches
        ):
            watermarks[day] = max(watermarks.get(day, 0), int(ingestion_id))
        recorded_rows = self.days.read().collect() if self.days.exists else []
        pending_rows = [
            row
            for row in recorded_rows
            if row.intake > watermarks.get(row.report_date.isoformat(), 0)
        ]
        pending_days = []
        for day in sorted({row.report_date for row in pending_rows}):
            rows = [row for row in pending_rows if row.report_date == day]
            time_range = min(row.first for row in rows), max(row.last for row in rows)
            pending_days.append(
                PendingDay(
                    day,
                    sorted(row.intake for row in rows),
                    time_range,
                    any(row.revised for row in rows),
                )
            )
        return pending_days

    def reports_of(self, pending: PendingDay) -> DataFrame:
        return self.reports.read().filter(
            (col("report_date") == pending.day) & col("intake").isin(pending.intakes)
        )

    def _note_reports(self, incoming: DataFrame, ingestion_id: int) -> None:
        existing = self.reports.matching(incoming, SCOPE_KEY).select(
            *incoming.columns, lit(True).alias("revised")
        )
        merged = (
            incoming.unionByName(existing, allowMissingColumns=True)
            .groupBy(*SCOPE_KEY)
            .agg(
                expr("min(first_reported_at) AS first_reported_at"),
                expr("max(reported_at) AS reported_at"),
                expr("count(revised) > 0 AS revised"),
            )
        )
        updates = merged.withColumns(
            {"report_date": utc_date("reported_at"), "intake": lit(ingestion_id)}
        )
        upserted = self.reports.upsert(updates)
        self.days.upsert(
            upserted.groupBy("intake", "report_date").agg(
                expr("unix_micros(min(first_reported_at)) AS first"),
                expr("unix_micros(max(reported_at)) AS last"),
                expr("bool_or(revised) AS revised"),
            )
        )


def run_backfill(
    inputs: Inputs,
    folder: str,
    options: ExportOptions = ExportOptions(),
    max_days: int | None = None,
    before: date | None = None,
) -> DataFrame:
    """Export all pending days, or the earliest `max_days` of them, and return the full `folder`/samples table.

    A report is assigned to the day of its latest row. A day's samples and completion marker are committed atomically,
    so an interrupted day leaves no visible output and is retried. For a completed day, only reports added or extended
    by later files are reprocessed. A report extended past midnight moves to the new day's partition.
    Days on or after `before` are skipped.
    """
    options.check(inputs.spark)
    calendar = ReportCalendar(inputs.spark, folder)
    table = Table(
        inputs.spark, f"{folder}/samples", SCOPE_KEY, partition_by=["report_date"]
    )
    routes, _ = run_concurrently(
        inputs.spark,
        lambda: store_routes(inputs["processes"], folder, options),
        lambda: calendar.take_in(inputs, options.source_tables),
    )
    # List the source files after ingestion so that every file tracked by the calendar is included.
    sources = get_enabled_sources(inputs, options)

    def build_samples(
        source_dfs: Sources, partitioner: ReportPartitioner, day: date | None
    ) -> DataFrame:
        samples = export_reports(
            source_dfs,
            partitioner,
            routes,
            options,
            get_collector_events_if_enabled(inputs, options),
        )
        return samples.withColumn("report_date", lit(day).cast("date"))

    for pending in [
        candidate
        for candidate in calendar.due_days(table.batches)
        if before is None or candidate.day < before
    ][:max_days]:
        day_sources = _filter_to_pending_time_range(pending, sources)
        samples = build_samples(
            day_sources,
            ReportPartitioner.of(*day_sources.values()).only(
                calendar.reports_of(pending)
            ),
            pending.day,
        )
        write = table.upsert if pending.has_revisions else table.append
        write(samples, batch=f"{pending.day.isoformat()}@{pending.intakes[-1]}")
    return (
        table.read()
        if table.exists
        else build_samples(sources, ReportPartitioner(), None).limit(0)
    )


def summarize_backfill(samples: DataFrame) -> DataFrame:
    """Count processes, reports, families and samples per day and job by rolling up per-report counts."""
    group_cols = ["report_date", "job"]
    report_counts = samples.groupBy(*group_cols, *SCOPE_KEY).agg(
        count_distinct(*FAMILY_KEY).alias("families"), expr("count(*) AS samples")
    )
    return report_counts.groupBy(*group_cols).agg(
        expr("count(DISTINCT process_id) AS process_count"),
        expr("count(*) AS scope_count"),
        expr("sum(families) AS family_count"),
        expr("sum(samples) AS sample_count"),
    )


def _filter_to_pending_time_range(pending: PendingDay, sources: Sources) -> Sources:
    """Filter each source to the time range of a day's pending reports so that scans can skip other days."""
    in_time_range = col("reported_at").between(
        *(timestamp_micros(lit(micros)) for micros in pending.span)
    )
    return {name: rows.filter(in_time_range) for name, rows in sources.items()}
