"""Shared lifecycle for streaming jobs: start, stop, run once, and resume from a checkpoint."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from metricloom.options import Period

# These jobs accept arbitrarily late data, so their state has no watermark and must be kept off-heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Maintains tables in `folder` from a streaming `source`, resuming from the folder's checkpoint if present.

    Spark may replay the last batch after a restart. Jobs only upsert by key, so replays are idempotent.
    """

    def __init__(self, source: DataFrame, folder: str):
        self.spark = source.sparkSession
        self.source = source
        self.folder = folder
        self._query: StreamingQuery | None = None

    def changes(self) -> DataFrame:
        """Return the stream whose new and updated rows are passed to `apply`."""
        return self.source

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of `changes`."""

    def prepare(self) -> None:
        """Prepare static tables. Called once per start."""

    def start(self, period: Period = Period()) -> StreamingQuery:
        """Start the query with a trigger interval of `period`. It runs until `stop` is called."""
        return self._launch(processingTime=f"{period.micros // 1_000} milliseconds")

    def stop(self) -> None:
        if self._query is not None:
            self._query.stop()

    def report(self) -> None:
        """Process all available input and block until done, whether or not the job is already running."""
        if self._is_running:
            self._query.processAllAvailable()
        else:
            self._launch(availableNow=True).awaitTermination()

    @contextmanager
    def reusable(self, batch: DataFrame) -> Iterator[DataFrame]:
        """Cache the batch and yield it in the job's session (see `adopted`), unpersisting it on exit."""
        try:
            batch.persist().count()
            with self.adopted(batch) as df:
                yield df
        finally:
            batch.unpersist()

    @contextmanager
    def adopted(self, batch: DataFrame) -> Iterator[DataFrame]:
        """Rebind the batch to the job's own session, because the streaming session cannot optimize skewed joins."""
        view_name = f"batch_{uuid.uuid4().hex}"
        batch.createGlobalTempView(view_name)
        try:
            yield self.spark.table(
                f"{self.spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            self.spark.catalog.dropGlobalTempView(view_name)

    @property
    def _is_running(self) -> bool:
        return self._query is not None and self._query.isActive

    def _launch(self, **trigger: str | bool) -> StreamingQuery:
        if self._is_running:
            raise RuntimeError(f"the job for {self.folder} is already running")
        self.prepare()
        writer = (
            self.changes()
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        with _temporary_conf_defaults(self.spark, STATE_STORE_DEFAULTS):
            self._query = writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()
        return self._query


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
