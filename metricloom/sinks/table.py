"""Parquet tables with atomic replace, append and upsert, without the extra JARs of a table format."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod, shiftright, xxhash64
from pyspark.sql.types import StructType

from metricloom.operators.skew import first_per_key_with_ties, lookup
from metricloom.session import run_concurrently
from metricloom.sinks.commits import DATA_FOLDER, CommitLog

# Compact this many parts of one generation into a single part of the next to keep reads fast.
PARTS_PER_GENERATION = 16
NUM_BUCKETS = 1024
# Names and request bodies contain long repeated sequences, which Snappy compresses poorly.
COMPRESSION = "zstd"


def process_bucket(*epoch_cols: Column) -> Column:
    """Bucket rows by process ID range, since processes with adjacent IDs tend to run together.

    If `epoch_cols` are given, a long-lived process rolls over to another bucket whenever their values change.
    """
    return pmod(xxhash64(shiftright("process_id", 9), *epoch_cols), NUM_BUCKETS)


def report_bucket() -> Column:
    return process_bucket(shiftright("snapshot_id", 12))


class Table:
    """A table stored as a list of Parquet folders (parts). Each write adds one part in a single commit.

    If the table has a `key`, rows in a later part replace all earlier rows with the same key, so
    upserts write only the changed rows and are idempotent. Key columns must not be null.
    `bucket` is a small integer derived from key columns. It partitions each part so `matching` can prune most of it.
    A write may pass a `batch` ID, which is recorded in the same commit so jobs can resume. `options` go to the writer.
    Every write returns its rows read back from storage, so callers can reuse them without recomputation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        bucket: Column | None = None,
        options: Mapping[str, str | int] | None = None,
    ):
        self.spark = spark
        self._log = CommitLog(spark, path)
        self._bucket = None if bucket is None else bucket.cast("int")
        self._partition_by = list(partition_by)
        self._options = {"compression": COMPRESSION, **(options or {})}
        self._key = list(key) or self._committed("key")

    @property
    def exists(self) -> bool:
        return self._log.current is not None

    @property
    def batches(self) -> frozenset[str]:
        """The IDs of the committed batches."""
        return frozenset(self._committed("batches"))

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Return the current rows or, before the first write, an empty DataFrame with the schema of `like`."""
        if self.exists:
            return _drop_tombstones(self._combine(self._committed("parts")))
        if like is None:
            raise FileNotFoundError(f"no table has been written to {self._log.path}")
        return like.limit(0)

    def matching(
        self, df: DataFrame, join_keys: Sequence[str], like: DataFrame | None = None
    ) -> DataFrame:
        """Semi-join the current rows with `df` on `join_keys`, reading only the relevant buckets."""
        if not self.exists:
            return self.read(df if like is None else like)
        buckets = (
            None
            if self._bucket is None
            else [
                bucket_id
                for (bucket_id,) in df.select(self._bucket).distinct().collect()
            ]
        )
        current_df = _drop_tombstones(self._combine(self._committed("parts"), buckets))
        return lookup(
            current_df, df.select(*join_keys).distinct(), join_keys, "left_semi"
        ).select(current_df.columns)

    def replace(self, df: DataFrame) -> DataFrame:
        part = self._write(df)
        self._commit([part], frozenset())
        return _drop_tombstones(self._scan([part]))

    def append(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Append rows. In a keyed table their keys must never have been written, as reads do not deduplicate appends."""
        part = self._write(df) | {"new_keys": True}
        self._commit(
            [*self._committed("parts"), part], self.batches | ({batch} - {None})
        )
        return _drop_tombstones(self._scan([part]))

    def upsert(
        self,
        df: DataFrame,
        covering: DataFrame | None = None,
        batch: str | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Replace the stored rows of every key in `df`. Keys that appear only in `covering` are deleted.

        `rebalance` can be disabled if `df` is already partitioned by bucket.
        """
        if not self._key:
            raise ValueError(f"{self._log.path} has no key to upsert by")
        if covering is not None:
            tombstones = (
                covering.select(*self._key).distinct().withColumn("_marker", lit(True))
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        part = self._write(df, rebalance=rebalance)
        self._commit(
            self._compact([*self._committed("parts"), part]),
            self.batches | ({batch} - {None}),
        )
        return _drop_tombstones(self._scan([part]))

    def delete(self, keys: DataFrame) -> None:
        self.upsert(self.read().limit(0), covering=keys)

    def plain_folders(self) -> list[str]:
        """Return folders from which any Parquet reader gets exactly the current rows. Upserts are compacted first."""
        if self._key and not all(
            part.get("new_keys") for part in self._committed("parts")[1:]
        ):
            self._commit(
                [
                    self._write(
                        self.read(), self._committed("parts")[0]["generation"] + 1
                    )
                ],
                self.batches,
            )
        return [
            f"{self._log.path}/{part['folder']}" for part in self._committed("parts")
        ]

    def unused_folders(self) -> list[str]:
        """List superseded and partially written parts, which a retention policy may delete while no job is writing."""
        active_folders = {part["folder"] for part in self._committed("parts")}
        return [
            f"{self._log.path}/{folder}"
            for folder in self._log.folders()
            if folder not in active_folders
        ]

    def _committed(self, field_name: str) -> list:
        return self._log.current[field_name] if self.exists else []

    def _commit(self, parts: list[dict], batches: frozenset[str]) -> None:
        self._log.commit({"key": self._key, "batches": sorted(batches), "parts": parts})

    def _write(
        self, df: DataFrame, generation: int = 0, rebalance: bool = True
    ) -> dict:
        folder = self._log.new_folder()
        partition_cols = self._partition_by
        schema = StructType([field for field in df.schema if field.name != "_marker"])
        if self._bucket is not None:
            partition_cols = [*partition_cols, "_bucket"]
            df = df.withColumn("_bucket", self._bucket)
            df = df.hint("rebalance", *partition_cols) if rebalance else df
        df.write.options(**self._options).parquet(
            f"{self._log.path}/{folder}", partitionBy=partition_cols or None
        )
        return {
            "folder": folder,
            "generation": generation,
            "schema": schema.jsonValue(),
        }

    def _scan(self, parts: list[dict], buckets: list[int] | None = None) -> DataFrame:
        schema = StructType.fromJson(parts[-1]["schema"])
        schema = (
            schema.add("_marker", "boolean")
            .add("_part", "string")
            .add("_bucket", "integer")
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self._log.path}/{DATA_FOLDER}"
        )
        df = reader.parquet(*(f"{self._log.path}/{part['folder']}" for part in parts))
        return (
            df if buckets is None else df.filter(col("_bucket").isin(buckets))
        ).drop("_bucket")

    def _combine(
        self, parts: list[dict], buckets: list[int] | None = None
    ) -> DataFrame:
        """Merge parts on read. The first part and appends are usually the largest, so they are anti-joined, not ranked."""
        upsert_parts = [
            part for part in parts[1:] if self._key and not part.get("new_keys")
        ]
        base_df = self._scan(
            [part for part in parts if part not in upsert_parts], buckets
        )
        if not upsert_parts:
            return base_df
        changes = self._scan(upsert_parts, buckets)
        latest_changes = (
            first_per_key_with_ties(changes, self._key, desc("_part"))
            if len(upsert_parts) > 1
            else changes
        )
        return latest_changes.unionByName(
            lookup(base_df, changes.select(*self._key), self._key, "left_anti")
        )

    def _compact(self, parts: list[dict]) -> list[dict]:
        older_parts = parts[:-PARTS_PER_GENERATION]
        recent_parts = parts[-PARTS_PER_GENERATION:]
        generation = recent_parts[0]["generation"]
        if (
            len(recent_parts) < PARTS_PER_GENERATION
            or generation != recent_parts[-1]["generation"]
        ):
            return parts
        merged_df = self._combine(recent_parts)
        return self._compact(
            [
                *older_parts,
                self._write(
                    (
                        merged_df.drop("_part")
                        if older_parts
                        else _drop_tombstones(merged_df)
                    ),
                    generation + 1,
                ),
            ]
        )


def replace_tables(folder: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Replace the named tables in `folder` concurrently, and return the first one read back from storage."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(Table(spark, f"{folder}/{name}").replace, df)
        for name, df in tables.items()
    )
    return run_concurrently(spark, *writes)[0]


def _drop_tombstones(df: DataFrame) -> DataFrame:
    """Drop tombstones: key-only rows that mark earlier rows with the same key as deleted."""
    return df.filter("_marker IS NULL").drop("_marker", "_part")
