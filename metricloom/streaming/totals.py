"""Running aggregates over a stream of updates in which duplicates may arrive arbitrarily late.

Deduplicating in a state store would require keeping an entry per update indefinitely. Instead, each process's
sequence numbers are tracked in bitmaps, using one bit per update. The bitmaps and aggregates are stored in
bucketed tables, and each batch reads only the affected buckets.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, isnull, lit, shiftright, struct, when

from metricloom.functions.bitmaps import bit_mask, word_index
from metricloom.model import UPDATE_KEY
from metricloom.operators.skew import deduplicate_by_key, lookup
from metricloom.sinks.table import Table, process_bucket
from metricloom.streaming.job import StreamJob

BITMAP_WORD_KEY = ("process_id", "word")


class RunningTotals(StreamJob):
    """Aggregates each update exactly once into `accumulators` by `key`, and passes the changed rows to `publish`.

    A batch can safely be retried after failing at any point. Its updates are marked as seen only in the final
    step, and each accumulator stores its last applied batch ID, so no batch is applied twice.
    """

    def __init__(
        self, updates: DataFrame, folder: str, key: Sequence[str], bucket: Column
    ):
        super().__init__(updates, folder)
        self.key = list(key)
        self.seen = Table(
            self.spark,
            f"{folder}/seen",
            BITMAP_WORD_KEY,
            bucket=process_bucket(shiftright("word", 14)),
        )
        self.accumulators = Table(
            self.spark, f"{folder}/accumulators", key, bucket=bucket
        )

    @abstractmethod
    def condense(self, updates: DataFrame) -> DataFrame:
        """Aggregate deduplicated updates into one accumulator per key."""

    @abstractmethod
    def combine(self, new: Column, old: Column) -> dict[str, Column]:
        """Merge two accumulators, returning an expression for each field."""

    @abstractmethod
    def publish(self, changed: DataFrame, batch_id: int) -> None:
        """Update the job's output from the accumulators that changed in this batch."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with self.reusable(self._unseen(batch)) as updates:
            self.publish(self._accumulate(self.condense(updates), batch_id), batch_id)
            seen_bits = bit_or(bit_mask("seq").bitwiseOR(col("bits"))).alias("bits")
            self.seen.upsert(updates.groupBy(*BITMAP_WORD_KEY).agg(seen_bits))

    def _unseen(self, batch: DataFrame) -> DataFrame:
        indexed = batch.withColumn("word", word_index("seq"))
        bitmaps = self.seen.matching(
            indexed,
            BITMAP_WORD_KEY,
            like=indexed.selectExpr(*BITMAP_WORD_KEY, "0L AS bits"),
        )
        updates = lookup(
            deduplicate_by_key(indexed, UPDATE_KEY), bitmaps, BITMAP_WORD_KEY, "left"
        ).fillna({"bits": 0})
        return updates.filter(bit_mask("seq").bitwiseAND(col("bits")) == 0)

    def _accumulate(self, aggregates: DataFrame, batch_id: int) -> DataFrame:
        if self.accumulators.exists:
            value_cols = [name for name in aggregates.columns if name not in self.key]
            existing = self.accumulators.matching(aggregates, self.key)
            existing = existing.select(
                *self.key, struct(*value_cols).alias("old"), "batch_id"
            )
            combined = self.combine(struct(*value_cols), col("old"))
            current = (
                when(isnull("old"), struct(*value_cols))
                .when(col("batch_id") == batch_id, col("old"))
                .otherwise(struct(*(combined[name].alias(name) for name in value_cols)))
            )
            joined = aggregates.join(existing, self.key, "left").select(
                *self.key, current.alias("current")
            )
            aggregates = joined.select(*self.key, "current.*")
        return self.accumulators.upsert(
            aggregates.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )
