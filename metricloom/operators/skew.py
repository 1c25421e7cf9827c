"""Ranking and join helpers that handle data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    rank,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from metricloom.functions import ColumnOrName

# Row count above which a key is considered hot and is not sorted in a single task.
HOT_KEY_ROWS = 50_000
# Maximum number of hot keys tracked individually. Above this limit, all keys are treated as hot.
LISTED_KEYS = 100_000
BROADCAST_BYTES = 32 * 1024 * 1024


def estimate_partition_count(spark: SparkSession, loads: float) -> int:
    """Return the partition count for data that would fill `loads` tasks.

    Adaptive execution sizes tasks by compressed bytes. Metric names compress so well that those tasks would spill.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        max(shuffle_partitions, math.ceil(loads))
        if loads > 1
        else min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )


def first_per_key(
    rows: DataFrame, key: Sequence[ColumnOrName], *order_by: ColumnOrName
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`. Spark applies the limit both before and after the shuffle."""
    window = Window.partitionBy(*key).orderBy(*(order_by or key[:1]))
    return (
        rows.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def first_per_key_with_ties(
    rows: DataFrame, key: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Like `first_per_key`, but keep all rows tied at rank 1."""
    window = Window.partitionBy(*key).orderBy(*order_by)
    return (
        rows.withColumn("_place", rank().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def deduplicate_by_key(rows: DataFrame, key: Sequence[ColumnOrName]) -> DataFrame:
    """Keep one arbitrary row per `key`, preserved bit for bit. Columns unused downstream are pruned."""
    return first_per_key(rows, key)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Return distinct rows, optimized for narrow rows with long strings such as metric names.

    Spark's first-level hash map copies a string key once for every byte that it hashes. A struct
    key bypasses that level, which roughly halves the cost.
    """
    return rows.selectExpr("struct(*) AS row").distinct().select("row.*")


def lookup(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a lookup `table` with few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise adaptive execution splits skewed partitions,
    but only if the join does not share its shuffle with an upstream or downstream aggregate or window.
    Adding a hash of the keys as an extra join key gives the join its own shuffle. Equal values of different
    types hash differently, so both sides are cast to their common type before hashing.
    """
    left_types, right_types = (
        [side.schema[name].dataType for name in join_keys] for side in (rows, table)
    )
    if [dtype.simpleString() for dtype in left_types] == [
        dtype.simpleString() for dtype in right_types
    ]:
        key_hash = xxhash64(*join_keys)
    else:
        common_schema = rows.select(*join_keys).union(table.select(*join_keys)).schema
        key_hash = xxhash64(
            *(col(field.name).cast(field.dataType) for field in common_schema)
        )
    return (
        rows.withColumn("_tag", key_hash)
        .join(table.withColumn("_tag", key_hash), [*join_keys, "_tag"], how)
        .drop("_tag")
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    salts: int,
) -> DataFrame:
    """Left join after salting `rows` with a hash of `spread_by` and replicating each `table` row `salts` times."""
    salted = rows.withColumn("_salt", pmod(xxhash64(spread_by), salts))
    replicated = table.withColumn("_salt", expr(f"explode(sequence(0L, {salts - 1}))"))
    return salted.join(replicated, [*join_keys, "_salt"], "left").drop("_salt")


def lookup_in_stream(
    stream: DataFrame, table: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join a stateful stream, which runs without adaptive execution, to a lookup `table`.

    Use a broadcast join if the table's estimated size is small enough, and a salted join otherwise.
    """
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= BROADCAST_BYTES:
        return stream.join(broadcast(table), list(join_keys), "left")
    return salted_lookup(stream, table, join_keys, spread_by, salts=32)


def build_hot_key_predicate(
    rows: DataFrame, key: Sequence[str], more_than: int | None = None
) -> Column | None:
    """Eagerly count rows per key and return a predicate matching all hot keys, or None if there are none.

    The predicate can have false positives, so use it only to choose between two exact algorithms.
    """
    hash_expr = f"xxhash64({', '.join(key)})"
    threshold = HOT_KEY_ROWS if more_than is None else more_than
    hot_key_counts = (
        rows.selectExpr(f"{hash_expr} AS tag")
        .groupBy("tag")
        .count()
        .filter(f"count > {threshold}")
    )
    hash_literals = [
        f"{row.tag}L" for row in hot_key_counts.orderBy("tag").take(LISTED_KEYS + 1)
    ]
    if len(hash_literals) > LISTED_KEYS:
        return lit(True)
    return (
        expr(f"{hash_expr} IN ({', '.join(hash_literals)})") if hash_literals else None
    )
