"""Streaming jobs over individual metric updates."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    kll_sketch_merge_bigint,
    lit,
    timestamp_micros,
    when,
)

from metricloom.analytics.fleet import minute_totals, summable_updates
from metricloom.functions.numbers import try_cast_long
from metricloom.functions.times import HOUR
from metricloom.model import FAMILY_KEY, METRIC_KEY, QUANTILE_LEVELS, SUMMARY_KINDS
from metricloom.operators.accumulate import known_updates, total_count
from metricloom.operators.export import build_candidate_series, resolve_published_series
from metricloom.operators.exposition import push_requests
from metricloom.operators.skew import lookup_in_stream
from metricloom.options import ExportOptions, Gateway
from metricloom.plans.fleet import store_routes
from metricloom.sinks.delivery import StreamDelivery
from metricloom.sinks.table import NUM_BUCKETS, Table, process_bucket
from metricloom.sinks.transport import Transport
from metricloom.streaming.totals import RunningTotals

# KLL sketch size per metric. Quantiles are exact up to this many observations, with about 0.3% rank error beyond that.
SKETCH_SIZE = 1_000
PROCESS_FAMILY_KEY = ("process_id", *FAMILY_KEY)
APP_MINUTE_KEY = ("app_name", "base_name", "kind", "window_start")


class RunningReadings(RunningTotals):
    """Streaming version of `accumulate_readings`. Quantiles use a sketch to keep the state per metric bounded."""

    def __init__(self, updates: DataFrame, folder: str):
        super().__init__(updates, folder, METRIC_KEY, process_bucket())

    @abstractmethod
    def publish_readings(self, changed: DataFrame, batch_id: int) -> None:
        """Update the job's output with the readings that changed in this micro-batch."""

    def changes(self) -> DataFrame:
        return known_updates(self.source)

    def condense(self, updates: DataFrame) -> DataFrame:
        return updates.groupBy(*METRIC_KEY).agg(
            total_count().alias("total"),
            expr("max(IF(kind = 'gauge', struct(ts, seq, number), NULL)) AS last"),
            expr(
                f"kll_sketch_agg_bigint(IF(kind IN {SUMMARY_KINDS}, amount, NULL), {SKETCH_SIZE}) AS sketch"
            ),
        )

    def combine(self, new: Column, old: Column) -> dict[str, Column]:
        return {
            "total": new.total + old.total,
            "last": greatest(new.last, old.last),
            "sketch": kll_sketch_merge_bigint(old.sketch, new.sketch),
        }

    def publish(self, changed: DataFrame, batch_id: int) -> None:
        levels = lit([float(level) for level in QUANTILE_LEVELS])
        quantiles = when(
            kll_sketch_get_n_bigint("sketch") > 0,
            kll_sketch_get_quantile_bigint("sketch", levels),
        )
        readings = changed.select(
            *METRIC_KEY,
            try_cast_long(col("total")).alias("metric_count"),
            col("last.number").alias("gauge_value"),
            quantiles.cast("array<double>").alias("quantiles"),
        )
        self.publish_readings(readings, batch_id)


class CurrentReadings(RunningReadings):
    """Maintains the `readings` table: one row per metric, upserted whenever it changes."""

    def __init__(self, updates: DataFrame, folder: str):
        super().__init__(updates, folder)
        self.readings = Table(self.spark, f"{folder}/readings", METRIC_KEY)

    def publish_readings(self, changed: DataFrame, batch_id: int) -> None:
        self.readings.upsert(changed)


class PublishedSeries(RunningReadings):
    """Maintains the `series` table: the series each process would currently publish.

    A micro-batch contains only changed metrics, but these can conflict with unchanged ones. All `candidates`
    are therefore stored, and each affected metric family is resolved again from its full set of candidates.

    If a `transport` is given, each batch also pushes the affected families, using the batch ID as the
    snapshot ID. The gateway retains the other families.
    """

    routes: DataFrame

    def __init__(
        self,
        updates: DataFrame,
        processes: DataFrame,
        folder: str,
        options: ExportOptions = ExportOptions(),
        transport: Transport | None = None,
        gateway: Gateway = Gateway(),
    ):
        options.check(updates.sparkSession)
        super().__init__(updates, folder)
        self.processes = processes
        self.options = options
        self.gateway = gateway
        self.candidates = Table(
            self.spark,
            f"{folder}/candidates",
            ["process_id", "origin", "kind"],
            bucket=process_bucket(),
        )
        self.series = Table(self.spark, f"{folder}/series", PROCESS_FAMILY_KEY)
        self.delivery = (
            None if transport is None else StreamDelivery(self.spark, folder, transport)
        )

    def prepare(self) -> None:
        self.routes = store_routes(self.processes, self.folder, self.options)

    def publish_readings(self, changed: DataFrame, batch_id: int) -> None:
        # A metric whose value became null is no longer a candidate, but its family must still be recomputed.
        with_placeholders = changed.withColumns(
            {"metric_count": lit(0), "gauge_value": lit(0.0)}
        )
        affected = build_candidate_series(
            with_placeholders, ExportOptions(rename=self.options.rename)
        )
        self.candidates.upsert(
            build_candidate_series(changed, self.options), covering=affected
        )
        family_candidates = self.candidates.matching(affected, PROCESS_FAMILY_KEY)
        series = self.series.upsert(
            resolve_published_series(
                family_candidates, self.routes, self.options.labels
            ),
            covering=affected,
        )
        if self.delivery is not None:
            requests = push_requests(
                series.withColumn("snapshot_id", lit(batch_id).cast("bigint"))
            )
            # Use the batch ID as a logical timestamp so that clock skew cannot reorder batches.
            delivery_columns = {
                "gateway_url": lit(self.gateway.url),
                "reported_at": timestamp_micros("snapshot_id"),
            }
            self.delivery.send(requests.withColumns(delivery_columns))


class MinuteTotals(RunningTotals):
    """Maintains the `totals` table: count, sum and maximum per application name, metric and event-time minute."""

    def __init__(self, updates: DataFrame, processes: DataFrame, folder: str):
        six_hour_bucket = expr(
            f"pmod(unix_micros(window_start) div {6 * HOUR}, {NUM_BUCKETS})"
        )
        super().__init__(updates, folder, APP_MINUTE_KEY, six_hour_bucket)
        self._apps = processes.select("process_id", "app_name")
        self.totals = Table(self.spark, f"{folder}/totals", APP_MINUTE_KEY)

    def changes(self) -> DataFrame:
        return lookup_in_stream(
            summable_updates(self.source), self._apps, ["process_id"], spread_by="seq"
        )

    def condense(self, updates: DataFrame) -> DataFrame:
        return minute_totals(updates)

    def combine(self, new: Column, old: Column) -> dict[str, Column]:
        sums = {name: new[name] + old[name] for name in ("update_count", "amount_sum")}
        return sums | {"amount_max": greatest(new.amount_max, old.amount_max)}

    def publish(self, changed: DataFrame, batch_id: int) -> None:
        self.totals.upsert(
            changed.drop("batch_id").withColumn(
                "amount_sum", try_cast_long(col("amount_sum"))
            )
        )
