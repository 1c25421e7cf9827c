"""Overall, time-decayed, cumulative and fleet-wide quantiles of raw histogram and timer observations."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    exp,
    explode,
    expr,
    get,
    lit,
    pandas_udf,
    percentile_approx,
    unix_micros,
)

from metricloom.functions.buckets import bucket_value, log_bucket
from metricloom.functions.names import base_name
from metricloom.functions.times import DAY, HOUR, floor_time, next_tick, seconds_between
from metricloom.model import (
    METRIC_KEY,
    NANOS_PER_SECOND,
    QUANTILE_LEVELS,
    QUANTILES,
    SUMMARY_KINDS,
)
from metricloom.operators.ordered import forward_fill
from metricloom.operators.quantiles import exact_quantiles
from metricloom.operators.skew import distinct_rows, build_hot_key_predicate, lookup
from metricloom.options import Period
from metricloom.session import materialize

# Exponential decay rate of observation weights, chosen so that roughly the last five minutes dominate.
DECAY_PER_SECOND = 0.015
# Spark's quantile sketch uses doubles, which represent integers exactly up to this limit.
EXACT_IN_DOUBLE = 2**53
TICKS_PER_BLOCK = 360
END_OF_BLOCK = np.iinfo(np.int64).max
FLEET_QUANTILES = ("p50", "p95", "p99")


def observations(updates: DataFrame) -> DataFrame:
    """Select non-null histogram and timer amounts, without deduplicating."""
    return updates.where(f"kind IN {SUMMARY_KINDS} AND amount IS NOT NULL").select(
        *METRIC_KEY, "seq", "ts", "amount"
    )


def approx_quantiles(updates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate `quantiles` per metric using bounded-size sketches, with a rank error of at most 1 / `accuracy`.

    The sketch loses precision beyond 53 bits, so metrics with larger amounts fall back to exact quantiles.
    """
    observations_df = observations(updates).drop("ts")
    needs_exact = build_hot_key_predicate(
        observations_df.where(
            f"amount > {EXACT_IN_DOUBLE} OR amount < -{EXACT_IN_DOUBLE}"
        ),
        METRIC_KEY,
        more_than=0,
    )
    estimates = percentile_approx(
        "amount", [float(level) for level in QUANTILE_LEVELS], accuracy
    )
    approx_df = (
        distinct_rows(
            observations_df
            if needs_exact is None
            else observations_df.where(~needs_exact)
        )
        .groupBy(*METRIC_KEY)
        .agg(expr("count(*) AS observation_count"), estimates.alias("quantiles"))
    )
    if needs_exact is None:
        return approx_df
    exact_df = exact_quantiles(
        distinct_rows(observations_df.where(needs_exact)),
        METRIC_KEY,
        "amount",
        QUANTILE_LEVELS,
        hot=lit(True),
    )
    return approx_df.unionByName(exact_df)


def decayed_quantiles(updates: DataFrame, decay: float = DECAY_PER_SECOND) -> DataFrame:
    """Compute exact weighted `quantiles` per metric, with weights that decay exponentially with age.

    Age is relative to the metric's latest observation, so weights never overflow or all underflow to zero.
    """
    observations_df = observations(updates)
    last_ts_df = observations_df.groupBy(*METRIC_KEY).agg(expr("max(ts) AS last_ts"))
    weight = exp(seconds_between("ts", "last_ts") * -decay)
    joined_df = lookup(distinct_rows(observations_df), last_ts_df, METRIC_KEY)
    return exact_quantiles(
        joined_df,
        [*METRIC_KEY, "last_ts"],
        "amount",
        QUANTILE_LEVELS,
        build_hot_key_predicate(observations_df, METRIC_KEY),
        weight,
    )


def running_quantiles(updates: DataFrame, period: Period = Period()) -> DataFrame:
    """Estimate cumulative `quantiles` per metric, within 1%, at every tick that has new observations.

    Observations are counted per tick and logarithmic bucket, and ticks are grouped into blocks. Spark computes
    the cumulative histogram at the end of each block, so that blocks can then be processed independently.
    """
    tick_counts = materialize(
        distinct_rows(observations(updates))
        .groupBy(
            *METRIC_KEY,
            next_tick("ts", period.micros).alias("tick"),
            log_bucket("amount").alias("bucket"),
        )
        .count()
        .withColumns(
            {
                "block": floor_time("tick", TICKS_PER_BLOCK * period.micros),
                "tick": unix_micros("tick"),
            }
        )
    )
    cumulative_window = Window.partitionBy(*METRIC_KEY, "bucket").orderBy("block")
    cumulative_counts = (
        tick_counts.groupBy(*METRIC_KEY, "bucket", "block")
        .agg(expr("sum(count) AS count"))
        .withColumn("count", F.sum("count").over(cumulative_window))
    )
    block_end_counts = (
        forward_fill(cumulative_counts, METRIC_KEY, ["bucket"], "block")
        .drop("step_no")
        .withColumn("tick", lit(END_OF_BLOCK))
    )
    quantile_rows = pandas_udf(_batch_block_quantiles, "array<array<bigint>>")(
        "cells.tick", "cells.bucket", "cells.count"
    )
    estimates = (
        bucket_value(get("line", 2 + index)) for index in range(len(QUANTILES))
    )
    return (
        tick_counts.unionByName(block_end_counts)
        .groupBy(*METRIC_KEY, "block")
        .agg(expr("collect_list(struct(tick, bucket, count)) AS cells"))
        .select(*METRIC_KEY, explode(quantile_rows).alias("line"))
        .select(
            *METRIC_KEY,
            expr("timestamp_micros(line[0]) AS reported_at"),
            expr("line[1] AS observation_count"),
            array(*estimates).alias("quantiles"),
        )
    )


def hourly_histograms(updates: DataFrame) -> DataFrame:
    """Build a fleet-wide histogram per timer and hour, as a map from logarithmic bucket to count."""
    group_cols = [
        base_name().alias("base_name"),
        floor_time("ts", HOUR).alias("hour_start"),
    ]
    return (
        distinct_rows(observations(updates.where("kind = 'timer'")))
        .groupBy(*group_cols, log_bucket("amount").alias("bucket"))
        .count()
        .groupBy("base_name", "hour_start")
        .agg(
            expr(
                "map_from_entries(sort_array(collect_list(struct(bucket, count)))) AS histogram"
            )
        )
    )


def roll_up_histograms(hourly_df: DataFrame) -> DataFrame:
    """Estimate hourly and daily latency quantiles in seconds, within 1%, from `hourly_histograms` output."""
    periods = create_map(
        lit("hour"), col("hour_start"), lit("day"), floor_time("hour_start", DAY)
    )
    group_cols = ["base_name", "grain", "period_start"]
    counts = (
        hourly_df.select("*", explode(periods).alias("grain", "period_start"))
        .selectExpr(*group_cols, "explode(histogram) AS (bucket, count)")
        .groupBy(*group_cols, "bucket")
        .agg(expr("sum(count) AS count"))
        .withColumn(
            "observations", F.sum("count").over(Window.partitionBy(*group_cols))
        )
    )
    levels = [
        level
        for name, level in zip(QUANTILES, QUANTILE_LEVELS, strict=True)
        if name in FLEET_QUANTILES
    ]
    quantiles_df = exact_quantiles(
        counts,
        [*group_cols, "observations"],
        "bucket",
        levels,
        hot=None,
        weight=col("count"),
    )
    latency_cols = (
        (bucket_value(get("quantiles", index)) / NANOS_PER_SECOND).alias(name)
        for index, name in enumerate(FLEET_QUANTILES)
    )
    return quantiles_df.select(
        *group_cols, expr("observations AS observation_count"), *latency_cols
    )


def _batch_block_quantiles(
    ticks: pd.Series, buckets: pd.Series, counts: pd.Series
) -> pd.Series:
    return pd.Series(
        [
            _block_quantiles(*block).tolist()
            for block in zip(ticks, buckets, counts, strict=True)
        ],
        dtype=object,
    )


def _block_quantiles(
    ticks: np.ndarray, buckets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return one row per tick in a block: the tick, the cumulative count, and the bucket of each quantile."""
    ticks, row_idx = np.unique(ticks, return_inverse=True)
    buckets, col_idx = np.unique(buckets, return_inverse=True)
    count_matrix = np.zeros((len(ticks), len(buckets)), np.int64)
    count_matrix[row_idx, col_idx] = counts
    block_cumsum = count_matrix[:-1].cumsum(axis=0)
    block_end_counts = count_matrix[-1]
    cumulative_counts = (block_end_counts - block_cumsum[-1] + block_cumsum).cumsum(
        axis=1
    )
    totals = cumulative_counts[:, -1:]
    quantile_buckets = [
        buckets[(cumulative_counts * q.denominator < totals * q.numerator).sum(axis=1)]
        for q in QUANTILE_LEVELS
    ]
    return np.column_stack([ticks[:-1], totals, *quantile_buckets])
