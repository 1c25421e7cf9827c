"""Streaming jobs that export reports incrementally as their rows arrive."""

from abc import abstractmethod
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from metricloom.model import ATTRIBUTE_KEY, EVENT_KEY, SCOPE_KEY, SOURCE_KEYS
from metricloom.operators import export
from metricloom.operators.decorate import get_report_times
from metricloom.operators.exposition import push_requests
from metricloom.operators.jmx import find_malformed_beans
from metricloom.operators.reports import (
    STRETCH_SCOPE_KEY,
    ReportPartitioner,
    stretch,
    with_stretch,
)
from metricloom.operators.skew import deduplicate_by_key, first_per_key, lookup
from metricloom.options import (
    ExportOptions,
    Gateway,
    JmxConfigs,
    JmxOptions,
    MetricFilter,
)
from metricloom.plans.fleet import ConfiguredFleet, store_routes
from metricloom.session import materialize, run_concurrently
from metricloom.sinks.delivery import StreamDelivery
from metricloom.sinks.table import Table, process_bucket, report_bucket
from metricloom.sinks.transport import Transport
from metricloom.streaming.job import StreamJob

ROW_KEY = (*SCOPE_KEY, "row_key")


class ReportStream(StreamJob):
    """Maintains `samples` from streams of any of the three sources, and pushes every new or changed report.

    A report's rows may span batches, and a late row may supersede a metric family, so any new row causes the whole
    report to be re-exported and resent. Rows from earlier batches are stored in the bucketed table `rows`, and
    each batch reads only the affected buckets. No state store is needed.
    """

    def __init__(self, streams: export.Sources, folder: str, transport: Transport):
        super().__init__(_union_streams(streams), folder)
        self.tables = list(streams)
        self.rows = Table(self.spark, f"{folder}/rows", ROW_KEY, bucket=report_bucket())
        self.samples = Table(self.spark, f"{folder}/samples", SCOPE_KEY)
        self.quarantine = Table(
            self.spark, f"{folder}/quarantine/attributes", ATTRIBUTE_KEY
        )
        self.delivery = StreamDelivery(self.spark, folder, transport)
        self.receipts = self.delivery.receipts

    @abstractmethod
    def exported(
        self, sources: export.Sources, reports: ReportPartitioner
    ) -> DataFrame:
        """Return the routed samples for `sources`, which hold complete, deduplicated reports."""

    @abstractmethod
    def with_gateways(self, requests: DataFrame) -> DataFrame:
        """Add the `gateway_url` of each row's process."""

    def withdrawn(self, changed_reports: DataFrame) -> DataFrame | None:
        """Return reports whose old samples are deleted even if not replaced. New rows alone never empty a report."""
        return None

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rows = _union_with_new_flag(
            self.rows.matching(batch, SCOPE_KEY).drop("row_key"), batch
        )
        reports = ReportPartitioner.of(rows)
        with self.reusable(
            self._changed_reports(reports.gather(rows))
        ) as changed_reports:
            if self.rows.exists and changed_reports.isEmpty():
                return
            sources = {
                table: _unwrap_struct(changed_reports, table) for table in self.tables
            }
            run_concurrently(
                self.spark,
                partial(self._publish, sources, reports),
                partial(self._quarantine, sources),
            )
            # Write the rows last, so a restart before this point treats them as new and reprocesses the batch.
            self._remember(
                changed_reports.filter(col("is_new") & self._has_content()),
                reports.tasks,
            )

    def _has_content(self) -> Column:
        return expr(" OR ".join(f"{table} IS NOT NULL" for table in self.tables))

    def _changed_reports(self, df: DataFrame) -> DataFrame:
        """Return all deduplicated rows of reports with a new row. A row without content only triggers a re-export."""
        key_fields = [field for table in self.tables for field in _key_fields(table)]
        flagged = with_stretch(df).withColumn("has_content", self._has_content())
        deduped = first_per_key(
            flagged, [*STRETCH_SCOPE_KEY, "has_content", *key_fields], "is_new"
        )
        has_new_rows = F.max("is_new").over(Window.partitionBy(*STRETCH_SCOPE_KEY))
        result = (
            deduped.withColumn("changed", has_new_rows)
            .filter("changed")
            .drop("changed", "has_content", "_stretch")
        )
        # Rows of a series differ mostly in their value, so sorting them together reduces shuffle and storage size.
        return result.sortWithinPartitions(
            "process_id", stretch(), *key_fields, "snapshot_id"
        )

    def _publish(self, sources: export.Sources, reports: ReportPartitioner) -> None:
        report_times = materialize(get_report_times(*sources.values()))
        partitioner = reports.in_place(report_times)
        samples = self.exported(sources, partitioner)
        self.samples.upsert(samples, covering=self.withdrawn(report_times))
        # Avoid building requests from the stored samples, which would need another shuffle to group them by report.
        self.delivery.send(
            partitioner.join(push_requests(samples), self.with_gateways(report_times))
        )

    def _remember(self, df: DataFrame, num_partitions: int) -> None:
        """Upsert into `rows`. `row_key` duplicates a row's longest field, so it is computed after the shuffle."""
        keys = (
            f"IF({t} IS NULL, NULL, to_json(struct({', '.join(_key_fields(t))})))"
            for t in self.tables
        )
        by_bucket = df.repartitionByRange(num_partitions, report_bucket(), *SCOPE_KEY)
        keyed = by_bucket.select(
            *SCOPE_KEY,
            coalesce(*map(expr, keys)).alias("row_key"),
            *sorted(self.tables),
        )
        self.rows.upsert(keyed, rebalance=False)

    def _quarantine(self, sources: export.Sources) -> None:
        if "jmx_attributes" in sources:
            self.quarantine.upsert(find_malformed_beans(sources["jmx_attributes"]))


class ReportExport(ReportStream):
    """Exports a whole fleet to one gateway with shared options. Routes are computed once per start."""

    routes: DataFrame

    def __init__(
        self,
        streams: export.Sources,
        processes: DataFrame,
        folder: str,
        transport: Transport,
        options: ExportOptions = ExportOptions(),
        gateway: Gateway = Gateway(),
    ):
        options.check(processes.sparkSession)
        if options.registered_only:
            raise ValueError(
                "registered_only needs the stream of collector events that a RegisteredExport takes"
            )
        super().__init__(streams, folder, transport)
        self.processes = processes
        self.options = options
        self.gateway = gateway

    def prepare(self) -> None:
        self.routes = store_routes(self.processes, self.folder, self.options)

    def exported(
        self, sources: export.Sources, reports: ReportPartitioner
    ) -> DataFrame:
        return export.export_reports(
            sources, reports, self.routes, self.options, has_copies=False
        )

    def with_gateways(self, requests: DataFrame) -> DataFrame:
        return requests.withColumn("gateway_url", lit(self.gateway.url))


class RegisteredExport(ReportExport):
    """Exports only samples from registered collectors, tracking registrations through the `events` stream.

    An event may arrive after the reports it affects. Those reports are re-exported and resent, and any left
    without a collector have their samples deleted. Each batch replays events only for the affected processes.
    """

    history: DataFrame

    def __init__(
        self,
        streams: export.Sources,
        events: DataFrame,
        processes: DataFrame,
        folder: str,
        transport: Transport,
        options: ExportOptions = ExportOptions(),
        gateway: Gateway = Gateway(),
    ):
        super().__init__(
            streams,
            processes,
            folder,
            transport,
            replace(options, registered_only=False),
            gateway,
        )
        self.event_stream = events
        self.events = Table(
            self.spark, f"{folder}/events", EVENT_KEY, bucket=process_bucket()
        )
        self.scopes = Table(
            self.spark, f"{folder}/scopes", SCOPE_KEY, bucket=process_bucket()
        )

    def changes(self) -> DataFrame:
        return self.source.unionByName(
            _wrap_in_struct(self.event_stream, "event"), allowMissingColumns=True
        )

    def exported(
        self, sources: export.Sources, reports: ReportPartitioner
    ) -> DataFrame:
        return export.export_reports(
            sources, reports, self.routes, self.options, self.history, has_copies=False
        )

    def withdrawn(self, changed_reports: DataFrame) -> DataFrame:
        return changed_reports

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with self.adopted(batch) as incoming:
            rows = incoming.filter("event IS NULL").drop("event")
            events = _unwrap_struct(incoming, "event")
            existing_events = self.events.matching(
                incoming, ["process_id"], like=events
            )
            merged = materialize(
                first_per_key(
                    _union_with_new_flag(existing_events, events), EVENT_KEY, "is_new"
                )
            )
            self.history, new_events = merged.drop("is_new"), merged.filter(
                "is_new"
            ).drop("is_new")
            super().apply(
                rows.unionByName(
                    self._reopened_by(new_events), allowMissingColumns=True
                ),
                batch_id,
            )
            self.scopes.upsert(rows.select(*SCOPE_KEY).distinct())
            # Write the events last, so a restart before this point treats them as new and re-exports the same reports.
            self.events.upsert(new_events)

    def _reopened_by(self, events: DataFrame) -> DataFrame:
        """Return the keys of previously processed reports at or after their process's earliest event in `events`."""
        earliest = events.groupBy("process_id").agg(F.min("snapshot_id").alias("since"))
        scopes = self.scopes.matching(
            earliest, ["process_id"], like=events.select(*SCOPE_KEY)
        )
        return materialize(
            lookup(scopes, earliest, ["process_id"])
            .filter("snapshot_id >= since")
            .select(*SCOPE_KEY)
        )


class ConfiguredExport(ReportStream):
    """Exports each process of a `ConfiguredFleet` to its own gateway. Settings are resolved once per start."""

    fleet: ConfiguredFleet

    def __init__(
        self,
        readings: DataFrame,
        attributes: DataFrame,
        processes: DataFrame,
        properties: DataFrame,
        folder: str,
        transport: Transport,
        keep: MetricFilter | None = None,
        jmx_configs: JmxConfigs | None = None,
    ):
        super().__init__(
            {"readings": readings, "jmx_attributes": attributes}, folder, transport
        )
        self._resolve = partial(
            ConfiguredFleet, processes, properties, folder, keep, jmx_configs
        )

    def prepare(self) -> None:
        self.fleet = self._resolve()

    def exported(
        self, sources: export.Sources, reports: ReportPartitioner
    ) -> DataFrame:
        return self.fleet.export(
            sources["readings"],
            sources["jmx_attributes"],
            has_copies=False,
            reports=reports,
        )

    def with_gateways(self, requests: DataFrame) -> DataFrame:
        return self.fleet.with_gateways(requests)


class JmxExport(StreamJob):
    """Maintains `samples` from a stream of JMX bean attributes.

    Attributes never supersede each other, so the job is stateless: a duplicate just overwrites its own sample.
    """

    routes: DataFrame

    def __init__(
        self,
        attributes: DataFrame,
        processes: DataFrame,
        folder: str,
        beans: JmxOptions = JmxOptions(),
        host_instance: bool = False,
    ):
        beans.check(attributes.sparkSession)
        super().__init__(attributes, folder)
        self.processes = processes
        self.beans = beans
        self.host_instance = host_instance
        self.samples = Table(
            self.spark, f"{folder}/samples", [*SCOPE_KEY, "sample_seq"]
        )
        self.quarantine = Table(
            self.spark, f"{folder}/quarantine/attributes", ATTRIBUTE_KEY
        )

    def prepare(self) -> None:
        self.routes = store_routes(
            self.processes, self.folder, ExportOptions(host_instance=self.host_instance)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with self.reusable(deduplicate_by_key(batch, ATTRIBUTE_KEY)) as attributes:
            samples = export.union_collectors(
                export.collect_jmx_samples(attributes, self.beans)
            )
            self.samples.upsert(export.route_samples(samples, self.routes))
            self.quarantine.upsert(find_malformed_beans(attributes))


def _union_with_new_flag(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union existing and incoming rows, flagging the incoming ones with `is_new`."""
    return existing.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )


def _union_streams(streams: export.Sources) -> DataFrame:
    wrapped = (_wrap_in_struct(streams[table], table) for table in sorted(streams))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), wrapped)


def _wrap_in_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Keep the scope key columns and nest all other columns in `struct_col`."""
    return df.selectExpr(
        *SCOPE_KEY, f"struct(* EXCEPT ({', '.join(SCOPE_KEY)})) AS {struct_col}"
    )


def _key_fields(table: str) -> list[str]:
    """Return the nested field paths that uniquely identify a source's wrapped rows within a scope."""
    return [
        f"{table}.{column}" for column in SOURCE_KEYS[table] if column not in SCOPE_KEY
    ]


def _unwrap_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.filter(f"{struct_col} IS NOT NULL").select(*SCOPE_KEY, f"{struct_col}.*")
