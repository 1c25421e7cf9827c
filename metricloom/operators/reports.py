"""Report-level partitioning that shuffles an export's rows only once.

Duplicates, family conflicts, timestamps and request bodies are all handled within a single report. Rows are
repartitioned before conversion, when they are narrowest. Lookup tables are then co-partitioned with them.

Large exports are partitioned by stretch: a few consecutive reports from one process. These reports repeat the same
names and labels, so co-locating them improves compression in all downstream shuffles and files. They also share one
copy of their route.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, shiftright

from metricloom.functions import ColumnOrName
from metricloom.model import SCOPE_KEY
from metricloom.operators.skew import lookup, estimate_partition_count

# Sorting this many rows takes about 200 MB once they are rendered as labelled text lines.
ROWS_PER_TASK = 150_000
# A stretch has at most 16 reports, so a long-lived process is still distributed across all tasks.
STRETCH_BITS = 4
# Scope key for the output of `with_stretch`. Rows sorted by this key can be joined without another sort.
STRETCH_SCOPE_KEY = ("process_id", "_stretch", "snapshot_id")


def stretch() -> Column:
    return shiftright("snapshot_id", STRETCH_BITS)


def add_stretch_to_key(key: Sequence[str] = SCOPE_KEY) -> list[ColumnOrName]:
    """Append the stretch to a `key` that includes the scope. This keeps the same groups and avoids a reshuffle."""
    return [*key, stretch()]


def with_stretch(rows: DataFrame) -> DataFrame:
    """Add the `_stretch` column to already partitioned rows, which may be a union of several sources."""
    # The explode is an optimizer barrier. Without it, Spark computes the column per source and reshuffles the union.
    return rows.withColumn("_stretch", expr("explode(array(0))")).withColumn(
        "_stretch", stretch()
    )


@dataclass(frozen=True)
class ReportPartitioner:
    """Distributes reports across `tasks` partitions. With no arguments, any shuffling is left to the joins.

    `stretches` holds the distinct stretches. If it is unset, rows are partitioned by individual report.
    If `chosen` is set, rows are filtered to those reports.
    """

    tasks: int | None = None
    stretches: DataFrame | None = None
    chosen: DataFrame | None = None
    gathered: bool = False

    @classmethod
    def of(cls, *sources: DataFrame) -> Self:
        """Create a partitioner sized by an eager row count of `sources`.

        Stretches are not used for small inputs, or if any `snapshot_id` is null, since null join keys never match.
        """
        keys = reduce(
            DataFrame.union, (source.select(*SCOPE_KEY) for source in sources)
        )
        row_count, non_null_count = keys.agg(count("*"), count("snapshot_id")).first()
        use_stretches = row_count > ROWS_PER_TASK and non_null_count == row_count
        return cls(
            estimate_partition_count(keys.sparkSession, row_count / ROWS_PER_TASK),
            _get_distinct_stretches(keys) if use_stretches else None,
        )

    def only(self, scopes: DataFrame) -> Self:
        """Return a partitioner restricted to the reports in `scopes`, which must have one row per report."""
        return replace(
            self, stretches=self._listing(scopes), chosen=scopes.select(*SCOPE_KEY)
        )

    def in_place(self, scopes: DataFrame) -> Self:
        """Return a partitioner for already partitioned rows whose reports are listed in `scopes`."""
        return type(self)(self.tasks, self._listing(scopes), gathered=True)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition rows so that each report maps to the same partition for every source."""
        partition_key = (
            SCOPE_KEY if self.stretches is None else ("process_id", stretch())
        )
        partitioned = (
            rows
            if self.tasks is None or self.gathered
            else rows.repartition(self.tasks, *partition_key)
        )
        return (
            partitioned if self.chosen is None else self.join(partitioned, self.chosen)
        )

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join partitioned rows to `table` by report."""
        if self.stretches is None:
            return rows.join(table, list(SCOPE_KEY), how)
        table_with_stretch = table.withColumn("_stretch", stretch()).withColumnRenamed(
            "snapshot_id", "_snapshot_id"
        )
        # Use a range predicate: an equality would become a third join key, and Spark would reshuffle on all three.
        same_report = expr(
            "snapshot_id >= _snapshot_id AND snapshot_id <= _snapshot_id"
        )
        return self._meet(rows, table_with_stretch, same_report, how).drop(
            "_snapshot_id"
        )

    def lookup(
        self, rows: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join partitioned rows to `table` by process, replicating the table's row for each stretch."""
        if self.stretches is None:
            return lookup(rows, table, ["process_id"], how)
        return self._meet(
            rows, lookup(self.stretches, table, ["process_id"]), lit(True), how
        )

    def _meet(
        self, rows: DataFrame, table: DataFrame, condition: Column, how: str
    ) -> DataFrame:
        """Co-partition `table` by stretch and sort-merge join it. Broadcasting a small source would lose its partitioning."""
        # Repartition explicitly. If the table is already partitioned by stretch, Spark would otherwise
        # reshuffle `rows` to match the table's partition count.
        key_aliases = {"process_id": "_for_process", "_stretch": "_for_stretch"}
        partitioned = (
            table.repartition(self.tasks, *key_aliases)
            .withColumnsRenamed(key_aliases)
            .hint("merge")
        )
        stretch_col = col("_stretch") if "_stretch" in rows.columns else stretch()
        same_stretch = expr("process_id = _for_process") & (
            stretch_col == col("_for_stretch")
        )
        return rows.join(partitioned, same_stretch & condition, how).drop(
            *key_aliases.values()
        )

    def _listing(self, scopes: DataFrame) -> DataFrame | None:
        return None if self.stretches is None else _get_distinct_stretches(scopes)


def _get_distinct_stretches(scopes: DataFrame) -> DataFrame:
    return scopes.select("process_id", stretch().alias("_stretch")).distinct()
